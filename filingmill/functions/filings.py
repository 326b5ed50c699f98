"""Constants and column expressions for parsing filing fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Directory prefix of every valid document path.
DOCUMENT_PREFIX = "filings/data/"
AMENDMENT_SUFFIX = "/A"

# Form types with special handling in reports.
OWNERSHIP_CHANGE = "4"
EVENT_REPORT = "8-K"
PERIODIC_REPORTS = ("10-K", "10-Q")
DELAY_NOTICES = ("NT 10-K", "NT 10-Q")


def is_amendment(form_type: Column) -> Column:
    """Check whether a form type is an amendment to an earlier filing."""
    return form_type.endswith(AMENDMENT_SUFFIX)


def base_form(form_type: Column) -> Column:
    """Strip one amendment suffix from a form type, if present."""
    without_suffix = F.left(form_type, F.length(form_type) - len(AMENDMENT_SUFFIX))
    return F.when(is_amendment(form_type), without_suffix).otherwise(form_type)


def accession(filename: Column) -> Column:
    """Extract the accession number (submitter, year and serial) from the end of a document path, or return null."""
    suffix = F.right(filename, F.lit(25))
    return F.when(
        suffix.rlike(r"^/[0-9]{10}-[0-9]{2}-[0-9]{6}\.txt\z"), suffix.substr(2, 20)
    )


def submitter(accession_number: Column) -> Column:
    """Extract the ten-digit submitter ID from an accession number."""
    return accession_number.substr(1, 10)
