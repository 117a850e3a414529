"""Lab value typing and the lab file naming rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space trimmed from lab values: space, tab, CR, LF.
LAB_VALUE_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+\z"
# A plain decimal number: optional sign, digits with an optional fraction (or a
# fraction alone), optional exponent.  Anything else ('3+', '<0.1', '1d',
# '0x1p3', '12,5', 'NaN') is not a number here, although a cast would accept
# some of them.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Lab file names: lab_results_ + eight decimal digits (any digits pass as a
# date, Unicode digits included) + '_' + lower-case id + '.csv'.
LAB_FILE_NAME = r"^lab_results_\p{Nd}{8}_[a-z0-9]+\.csv\z"
EXPECTED_LAB_FILE_FORM = "lab_results_YYYYMMDD_<id>.csv"


def lab_value_number(test_value: Column) -> Column:
    """Numeric value of a lab result text, or null when the text is not a plain number."""
    trimmed = F.regexp_replace(test_value, LAB_VALUE_EDGE_SPACE, "")
    return F.when(trimmed.rlike(DECIMAL_NUMBER), trimmed.cast("double"))


def last_path_segment(key: Column) -> Column:
    return F.substring_index(key, "/", -1)


def lab_file_name_ok(key: Column) -> Column:
    """True when the last '/'-separated segment follows the lab file naming rule."""
    return last_path_segment(key).rlike(LAB_FILE_NAME)
