"""How people are grouped in reports: by sex and by age."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.text import normalised
from cohortkit.functions.time import full_years


def sex_group(sex: Column) -> Column:
    """female, male, other or unknown, from the codings that source systems use."""
    code = normalised(sex)
    return (
        F.when(code.isNull() | (code == "u"), "unknown").when(code.isin("f", "female"), "female")
        .when(code.isin("m", "male"), "male").otherwise("other")
    )


def age_group(born: Column, on: Column) -> Column:
    """The decade of a person's age on a date, such as 40-49; 90+ from 90 years; unknown when a date is missing."""
    decade = F.floor(full_years(born, on) / 10) * 10
    return F.when(decade.isNull(), "unknown").when(decade >= 90, "90+").otherwise(F.concat_ws("-", decade, decade + 9))
