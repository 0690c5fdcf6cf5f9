"""Company reference data: the company register, industry codes and market listings."""
