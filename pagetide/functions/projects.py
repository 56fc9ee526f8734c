"""Project code parsing. For example, `de.m.d` has language `de` and site type `m.d`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only this exact code identifies the English project; `EN` and `en.m` are separate projects.
ENGLISH = "en"
MOBILE_SITE = "m"


def extract_language(project_code: Column) -> Column:
    """Return the part of the project code before the first dot."""
    return F.substring_index(project_code, ".", 1)


def extract_site(project_code: Column) -> Column:
    """Return the part of the project code after the first dot, or "" if there is no dot."""
    return F.substr(project_code, F.length(extract_language(project_code)) + 2)
