"""Column expressions for checking and normalizing membership event statuses."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

ADD = "ADD"
REMOVE = "REMOVE"

# Stored logs contain both English and Chinese spellings of each status.
ADD_SPELLINGS = (ADD, "纳入")
REMOVE_SPELLINGS = (REMOVE, "剔除")


def is_addition(status_col: str = "status") -> Column:
    """Check whether the event adds a stock to a concept."""
    return col(status_col).isin(*ADD_SPELLINGS)


def is_removal(status_col: str = "status") -> Column:
    """Check whether the event removes a stock from a concept."""
    return col(status_col).isin(*REMOVE_SPELLINGS)


def canonical_status(status_col: str = "status") -> Column:
    """Normalize known spellings to ADD or REMOVE, leaving other statuses unchanged."""
    return (
        when(is_addition(status_col), ADD)
        .when(is_removal(status_col), REMOVE)
        .otherwise(col(status_col))
    )


def status_from_flag(isvalid: Column) -> Column:
    """Map the feed's validity flag to a status. Unknown flags pass through, and null becomes an empty string."""
    return (
        when(isvalid == "1", ADD)
        .when(isvalid == "0", REMOVE)
        .otherwise(coalesce(isvalid, lit("")))
    )
