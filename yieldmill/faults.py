"""Error codes, messages and exceptions for invalid documents and rejected loads."""


class ErrorReason:
    """Error codes used in a parsed document's `fault` column and the error log's `reason` column."""

    EMPTY = "empty"
    UNDECODABLE = "undecodable"
    BAD_JSON = "bad_json"
    NO_TABLE = "no_table"
    NO_ENTRIES = "no_entries"
    NO_STOCK_CODE = "no_stock_code"
    MISSING_HEADERS = "missing_headers"
    BAD_WIDTH = "bad_width"
    BAD_VALUE = "bad_value"
    NO_NEW_DATA = "no_new_data"
    SKIPPED_ROWS = "skipped_rows"


ERROR_MESSAGES = {
    ErrorReason.EMPTY: "The document is blank",
    ErrorReason.UNDECODABLE: "The document is not valid in its character set, or that set is not supported",
    ErrorReason.BAD_JSON: "The document is not a JSON array of objects",
    ErrorReason.NO_TABLE: "The document lacks the table or list that holds the data",
    ErrorReason.NO_ENTRIES: "The document has no complete entry",
    ErrorReason.NO_STOCK_CODE: "The document does not say which stock it is about",
    ErrorReason.MISSING_HEADERS: "The table lacks mandatory headers",
    ErrorReason.BAD_WIDTH: "The table has the wrong number of columns",
    ErrorReason.BAD_VALUE: "A line has no stock code, or text in place of a number",
    ErrorReason.NO_NEW_DATA: "The document holds nothing that was not loaded before",
    ErrorReason.SKIPPED_ROWS: "The document was loaded without its incomplete rows",
}


class LoadRejectedError(Exception):
    """Raised when a batch of documents is incompatible with the target table. The table is left unchanged."""
