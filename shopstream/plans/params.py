"""Default parameters of the named queries.

The dashboard's query date is normally today (:func:`shopstream.functions.business_date`);
the defaults below are for running a query by name without arguments.
"""

DEFAULT_DATE = "2025-03-15"
DEFAULT_KEYWORD = "red"
DEFAULT_OFFSET = 0
DEFAULT_PAGE_SIZE = 20
DEFAULT_LATE_THRESHOLD_MS = 86_400_000
DEFAULT_HOT_SHARE = 0.01
DEFAULT_LATE_DAYS = 1
DEFAULT_BATCHES = 30


def render_sql(sql: str, **params) -> str:
    """Fill ``{name}`` placeholders of a query's SQL with parameter values.

    Only the named placeholders are replaced, so other braces in the SQL (for
    example regular-expression counts) are left alone.
    """
    for name, value in params.items():
        sql = sql.replace("{" + name + "}", str(value))
    return sql
