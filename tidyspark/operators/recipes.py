"""Dataset specs and the five cleaning recipes.

A spec names a dataset, its delivered file, the columns it must have and the
recipe that cleans it.  Every recipe runs between the same prefix (drop
placeholder columns, normalize names, check required columns) and suffix
(fill missing text with ``N/A``); ``clean_table`` applies all three.  Step
order matters: title-casing runs before the fill, so the sentinel is never
turned into ``N/a``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyspark.functions.names import (
    drop_unnamed_columns,
    normalize_column_names,
    normalize_name,
    q,
)
from tidyspark.functions.nulls import fill_null_strings
from tidyspark.functions.text import lenient_int, title_case
from tidyspark.operators.cleaning import (
    check_required_columns,
    drop_incomplete_rows,
    drop_null_keys,
    null_key_condition,
    unpivot_years,
    upper_codes,
    year_columns,
)

INDICATOR_IDS = ("country_name", "country_code", "indicator_name", "indicator_code")
# Survey years every indicator file must carry.
SURVEY_YEARS = ("2011", "2014", "2017")

REASON_INCOMPLETE = "incomplete_years"
REASON_NULL_KEY = "null_key"


@dataclass(frozen=True)
class DatasetSpec:
    """How one delivered dataset is checked and cleaned.

    ``required`` holds normalized column names; ``recipe`` maps the
    normalized raw table to the cleaned one (before the final fill);
    ``reject`` gives, per normalized raw row, why the recipe drops it (or
    null); ``order_key`` is the natural order used for "first appearance".
    """

    name: str
    required: tuple[str, ...]
    recipe: Callable[[DataFrame], DataFrame] | None = None
    reject: Callable[[DataFrame], Column] | None = None
    order_key: tuple[str, ...] = ()
    year_prefix: str = ""

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"


# ---------------------------------------------------------------- recipes


def clean_country_series(df: DataFrame) -> DataFrame:
    """Upper-case both codes, drop rows lacking either, title-case descriptions."""
    df = upper_codes(df, ["countrycode", "seriescode"])
    df = drop_null_keys(df, ["countrycode", "seriescode"])
    return df.withColumn("description", title_case(q("description")))


def _typed_wide(df: DataFrame, year_prefix: str) -> tuple[DataFrame, list[str]]:
    years = year_columns(df.columns, year_prefix)
    wide = df.select(
        *[q(c) for c in INDICATOR_IDS], *[q(y).try_cast("double").alias(y) for y in years]
    )
    return wide, years


def clean_indicator_data(df: DataFrame, how: str = "any", year_prefix: str = "") -> DataFrame:
    """Wide indicator table -> long annual series ``(ids..., year, value)``.

    Keeps the four ids and every all-digit year column (after
    ``year_prefix``), reads years as DOUBLE, drops a wide row when any
    (``how='any'``, a balanced panel) or every (``how='all'``) year is null,
    NaN or not a number, then unpivots.  With ``how='all'`` a missing cell
    gives a null value.  Nothing is de-duplicated.
    """
    wide, years = _typed_wide(df, year_prefix)
    wide = drop_incomplete_rows(wide, years, how)
    if how == "all":
        wide = wide.withColumns({y: F.nanvl(q(y), F.lit(None).cast("double")) for y in years})
    return unpivot_years(wide, INDICATOR_IDS, years, prefix=year_prefix)


def clean_series(df: DataFrame, strict_keys: bool = False) -> DataFrame:
    """Fill missing text, then drop rows with a null code or name.

    Filling first means no key is null any more, so nothing is dropped;
    ``strict_keys=True`` drops rows with a null key before the fill.
    """
    keys = ["series_code", "indicator_name"]
    if strict_keys:
        return fill_null_strings(drop_null_keys(df, keys))
    return drop_null_keys(fill_null_strings(df), keys)


def clean_footnotes(df: DataFrame) -> DataFrame:
    """Drop rows without a series code, read years leniently, title-case text."""
    df = drop_null_keys(df, ["seriescode"])
    return df.withColumns(
        {"year": lenient_int(q("year")), "description": title_case(q("description"))}
    )


def clean_countries(df: DataFrame) -> DataFrame:
    """Drop rows without a code or a region, then fill missing text."""
    return fill_null_strings(drop_null_keys(df, ["country_code", "region"]))


# ----------------------------------------------------- rejected-row reasons


def _null_key_reason(keys: Sequence[str]) -> Callable[[DataFrame], Column]:
    def reason(df: DataFrame) -> Column:
        return F.when(null_key_condition(keys), F.lit(REASON_NULL_KEY))

    return reason


def _incomplete_reason(year_prefix: str) -> Callable[[DataFrame], Column]:
    def reason(df: DataFrame) -> Column:
        typed = [q(y).try_cast("double") for y in year_columns(df.columns, year_prefix)]
        cond = F.lit(False)
        for c in typed:
            cond = cond | c.isNull() | F.isnan(c)
        return F.when(cond, F.lit(REASON_INCOMPLETE))

    return reason


def _no_reason(df: DataFrame) -> Column:
    return F.lit(None).cast("string")


# ------------------------------------------------------------------ specs


def dataset_specs(year_prefix: str = "", strict_series_keys: bool = False,
                  indicator_how: str = "any") -> dict[str, DatasetSpec]:
    """The five delivered datasets, keyed by dataset name.

    ``year_prefix`` is the text before the digits of a year column: empty for
    the delivered CSV headers (``2011``), ``'yr'`` for tables whose year
    columns were stored as ``YR2011``.
    """
    specs = [
        DatasetSpec(
            "FINDEXCountry-Series",
            ("countrycode", "seriescode", "description"),
            clean_country_series,
            _null_key_reason(["countrycode", "seriescode"]),
            ("countrycode", "seriescode"),
        ),
        DatasetSpec(
            "FINDEXData",
            (*INDICATOR_IDS, *[year_prefix + y for y in SURVEY_YEARS]),
            lambda df: clean_indicator_data(df, indicator_how, year_prefix),
            _incomplete_reason(year_prefix) if indicator_how == "any" else None,
            ("country_code", "indicator_code", "year"),
            year_prefix,
        ),
        DatasetSpec(
            "FINDEXSeries",
            ("series_code", "topic", "indicator_name"),
            lambda df: clean_series(df, strict_series_keys),
            _null_key_reason(["series_code", "indicator_name"]) if strict_series_keys else _no_reason,
            ("series_code",),
        ),
        DatasetSpec(
            "FINDEXFootNote",
            ("countrycode", "seriescode", "year", "description"),
            clean_footnotes,
            _null_key_reason(["seriescode"]),
            ("countrycode", "seriescode", "year"),
        ),
        DatasetSpec(
            "FINDEXCountry",
            ("country_code", "short_name", "region", "income_group"),
            clean_countries,
            _null_key_reason(["country_code", "region"]),
            ("country_code",),
        ),
    ]
    return {s.name: s for s in specs}


def prepare(df: DataFrame, spec: DatasetSpec | None) -> DataFrame:
    """Common prefix: drop placeholder columns, normalize names, check contract."""
    df = normalize_column_names(drop_unnamed_columns(df))
    if spec is not None:
        check_required_columns(df, spec.required)
    return df


def clean_table(df: DataFrame, spec: DatasetSpec | None) -> DataFrame:
    """Prefix, the spec's recipe (none for a file without contract), then the fill."""
    df = prepare(df, spec)
    if spec is not None and spec.recipe is not None:
        df = spec.recipe(df)
    return fill_null_strings(df)


def rejected_rows(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The raw rows the spec's recipe drops, with a ``reason`` column.

    ``df`` is the raw table as delivered; the result keeps its columns and
    names.  The reason is evaluated on the normalized names the recipe sees.
    """
    prepared = prepare(df, spec)
    reason = (spec.reject or _no_reason)(prepared)
    raw = [f"_raw_{i}" for i in range(len(df.columns))]
    tagged = df.select(
        *[q(c).alias(r) for c, r in zip(df.columns, raw)],
        *[q(c).alias(normalize_name(c)) for c in drop_unnamed_columns(df).columns],
    )
    tagged = tagged.withColumn("_reason", reason)
    return tagged.where(F.col("_reason").isNotNull()).select(
        *[F.col(r).alias(c) for r, c in zip(raw, df.columns)], F.col("_reason").alias("reason")
    )
