-- Margins of the statements with five numeric inputs and a revenue.
-- uses: income_amounts
SELECT stock_code, year, quarter,
       revenue - cost AS gross_profit,
       (revenue - cost) / revenue * 100 AS gross_profit_margin,
       operating / revenue * 100 AS operating_profit_margin,
       net / revenue * 100 AS net_profit_margin,
       eps AS earnings_per_share
FROM (SELECT stock_code, year, quarter, operating_revenue::DOUBLE AS revenue, operating_cost::DOUBLE AS cost,
             operating_profit::DOUBLE AS operating, net_profit::DOUBLE AS net, basic_eps::DOUBLE AS eps
      FROM income_amounts)
WHERE revenue != 0 AND isfinite(revenue) AND isfinite(cost) AND isfinite(operating) AND isfinite(net) AND isfinite(eps)
