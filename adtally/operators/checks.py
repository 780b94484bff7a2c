"""Data quality checks and the aggregations that evaluate them.

Each check declares its required columns. If one is missing or has the wrong type, the check fails on
every row instead of raising an error. Checks in a suite share a single pass over the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    NumericType,
    StringType,
    StructType,
)

from adtally.functions.frames import lookup_join, sums
from adtally.functions.literals import or_predicate, literal, in_predicate

VERDICT_COLUMNS = (
    "check_type",
    "column_name",
    "element_count",
    "unexpected_count",
    "unexpected_percent",
    "success",
)


@dataclass(frozen=True)
class Check:
    """A data quality expectation for a table. Create instances with the factory functions below.

    Attributes:
        check_type: The kind of check.
        column_name: The column or key being checked. With ``check_type``, it identifies the check in reports.
        needs: Required columns (dotted paths for nested fields), mapped to their expected type classes.
        fails: A SQL predicate that is true for rows that violate the check. A null result passes.
        is_key: Whether the required columns must form a unique key.
        bounds: The minimum and maximum allowed values, if any.
    """

    check_type: str
    column_name: str
    needs: Mapping[str, type[DataType]]
    fails: str = "false"
    is_key: bool = False
    bounds: tuple[float | None, float | None] = (None, None)

    def fits(self, schema: StructType) -> bool:
        """Return whether the schema has all required columns with the expected types."""
        return all(
            isinstance(_get_field_type(schema, path), expected)
            for path, expected in self.needs.items()
        )


def exists(column: str) -> Check:
    """Expect the column to exist."""
    return Check("exists", column, {column: DataType})


def has_type(column: str, data_type: type[DataType]) -> Check:
    """Expect the column's type to be an instance of ``data_type``, such as ``IntegralType``."""
    return Check("type", column, {column: data_type})


def not_null(column: str) -> Check:
    """Expect the column to contain no nulls."""
    return Check("not_null", column, {column: DataType}, f"{column} IS NULL")


def in_set(column: str, values: Sequence[str] | Sequence[float]) -> Check:
    """Expect every non-null value to be one of ``values``."""
    data_type = (
        StringType if all(isinstance(value, str) for value in values) else NumericType
    )
    return Check(
        "in_set", column, {column: data_type}, f"NOT {in_predicate(column, values)}"
    )


def between(column: str, low: float | None = None, high: float | None = None) -> Check:
    """Expect every non-null value to be within the inclusive bounds. Either bound may be omitted."""
    out_of_range = (
        f"{column} < {literal(low)} OR {column} > {literal(high)} OR isnan({column})"
    )
    return Check(
        "between", column, {column: NumericType}, out_of_range, bounds=(low, high)
    )


def at_most(column: str, limit: str) -> Check:
    """Expect ``column`` not to exceed the ``limit`` column. A row passes if both are null and fails if only one is."""
    exceeds = f"NOT coalesce({column} <= {limit}, {column} <=> {limit})"
    return Check(
        f"at_most_{limit.removeprefix('n_')}",
        column,
        {column: NumericType, limit: NumericType},
        exceeds,
    )


def matches(column: str, pattern: str) -> Check:
    """Expect every non-null value to contain a match for the Java regular expression."""
    return Check(
        "regex", column, {column: StringType}, f"{column} NOT RLIKE {literal(pattern)}"
    )


def unique(columns: Sequence[str], name: str = "key") -> Check:
    """Expect ``columns`` to form a unique key, treating nulls as equal. All rows with a duplicate key fail."""
    return Check("unique", name, dict.fromkeys(columns, DataType), is_key=True)


def run_checks(
    df: DataFrame,
    checks: Sequence[Check],
    by: Sequence[str] = (),
    expected_groups: DataFrame | None = None,
) -> DataFrame:
    """Return one result per check and ``by`` group, with the ``VERDICT_COLUMNS`` and null statistics.

    Groups in ``expected_groups`` get results even if they have no rows.
    """
    schema = df.schema
    df = _add_missing_group_columns(df, by).withColumn("is_element", F.lit(True))
    if expected_groups is not None:
        df = df.unionByName(expected_groups, allowMissingColumns=True)
    # Each pass can group by only one unique key. Row-level checks run in the first pass.
    key_checks = [check for check in checks if check.is_key and check.fits(schema)]
    passes = [
        [check for check in checks if check not in key_checks[1:]],
        *([check] for check in key_checks[1:]),
    ]
    counts = (_count_failures(df, schema, pass_checks, by) for pass_checks in passes)
    return reduce(DataFrame.union, counts).selectExpr(
        "* EXCEPT (fits)",
        "try_divide(100 * missing_count, element_count) AS missing_percent",
        "try_divide(100 * unexpected_count, element_count) AS unexpected_percent",
        "try_divide(100 * unexpected_count, element_count - missing_count) AS unexpected_percent_nonmissing",
        "unexpected_count = 0 AND fits AS success",
    )


def with_examples(
    results: DataFrame, df: DataFrame, checks: Sequence[Check], limit: int = 20
) -> DataFrame:
    """Add ``examples`` to ungrouped ``results``: each check's smallest distinct failing values, as strings."""
    failure_exprs = [
        F.expr(
            f"IF({check.fails}, struct({_build_labels_sql(check)}, string({check.column_name}) AS value), NULL)"
        )
        for check in checks
        if check.fits(df.schema) and not check.is_key
    ]
    empty_array = F.expr("CAST(array() AS ARRAY<STRING>)")
    if not failure_exprs:
        return results.withColumn("examples", empty_array)
    label_cols = ("check_type", "column_name")
    # Spark applies the rank limit within each partition before it shuffles.
    examples = (
        df.select(F.inline(F.array(*failure_exprs)))
        .filter("value IS NOT NULL")
        .distinct()
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*label_cols).orderBy("value")),
        )
        .filter(F.col("place") <= limit)
        .groupBy(*label_cols)
        .agg(F.expr("sort_array(collect_list(value)) AS examples"))
    )
    return results.join(examples, list(label_cols), "left").withColumn(
        "examples", F.coalesce("examples", empty_array)
    )


def count_offending_values(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct ``offending`` value per check and ``by`` group, with its ``n_rows`` and the check's bounds.

    ``offending`` holds the values of the check's required columns, joined by ``|``. A check with no failures has one
    row where it is null.
    """
    schema = df.schema
    df = _add_missing_group_columns(df, by)
    label_cols = (*by, "check_type", "column_name")
    key_checks = [check for check in checks if check.is_key and check.fits(schema)]

    def build_failure_sql(check: Check) -> str:
        values = ", ".join(
            _format_value_sql(path, _get_field_type(schema, path))
            for path in check.needs
        )
        return (
            f"struct({_build_labels_sql(check)}, concat_ws('|', {values}) AS offending)"
        )

    failures_sql = ", ".join(
        f"IF({_get_failure_condition(check, schema)}, {build_failure_sql(check)}, NULL)"
        for check in checks
    )
    failures = df.filter(
        or_predicate(_get_failure_condition(check, schema) for check in checks)
    )
    failures = failures.selectExpr(
        *by, f"inline(array_compact(array({failures_sql})))", "1L AS n_rows"
    )
    for check in key_checks:
        duplicates = (
            df.groupBy(*_get_grouping_key(check, by))
            .agg(F.expr("count(*) AS n_rows"))
            .filter("n_rows > 1")
        )
        failures = failures.union(
            duplicates.selectExpr(
                *by, f"inline(array({build_failure_sql(check)}))", "n_rows"
            )
        )
    counts = failures.groupBy(*label_cols, "offending").agg(*sums("n_rows"))

    labels_sql = ", ".join(f"struct({_build_labels_sql(check)})" for check in checks)
    all_checks = (
        df.select(*by)
        .distinct()
        .selectExpr(*by, f"inline(array({labels_sql}))", "0L AS n_rows")
    )
    passed = lookup_join(
        all_checks,
        counts.filter("n_rows > 0").select(*label_cols).distinct(),
        label_cols,
        "left_anti",
    )
    bounds = F.create_map(
        *(
            F.lit(item)
            for check in checks
            for item in (_format_failure_reason(check), list(check.bounds))
        )
    )
    low, high = (
        bounds[F.concat_ws(":", "check_type", "column_name")][i] + F.lit(0).cast("long")
        for i in (0, 1)
    )
    return counts.unionByName(passed, allowMissingColumns=True).withColumns(
        {"min_value": low, "max_value": high}
    )


def with_failure_reasons(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``reasons``, a sorted array with the ``check_type:column_name`` of each check that the row fails."""
    flagged, reasons = df, []
    for i, check in enumerate(sorted(checks, key=_format_failure_reason)):
        condition = _get_failure_condition(check, df.schema)
        if check.is_key and check.fits(df.schema):
            keys = _get_grouping_key(check, by)
            duplicate_flags = df.groupBy(*keys).agg(
                F.expr(f"count(*) > 1 AS repeated_{i}")
            )
            condition = f"repeated_{i}"
            flagged = lookup_join(flagged, duplicate_flags.filter(condition), keys)
        reasons.append(F.when(F.expr(condition), _format_failure_reason(check)))
    # Most rows are valid, and checking for that is cheaper than building an array of nulls.
    reasons_col = F.when(F.isnull(F.coalesce(*reasons)), F.array()).otherwise(
        F.array_compact(F.array(*reasons))
    )
    return flagged.select(*df.columns, reasons_col.alias("reasons"))


def summarize(results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with the overall ``success``, ``success_statistics`` and all ``expectations``."""
    statistics_sql = """struct(
        count(*) AS evaluated_expectations,
        count_if(success) AS successful_expectations,
        count_if(NOT success) AS unsuccessful_expectations,
        try_divide(100 * count_if(success), count(*)) AS success_percent
    )"""
    return results.groupBy(*by).agg(
        F.expr("bool_and(success) AS success"),
        F.expr(f"{statistics_sql} AS success_statistics"),
        F.expr(
            "sort_array(collect_list(struct(check_type AS type, success, column_name AS args))) AS expectations"
        ),
    )


def _count_failures(
    df: DataFrame, schema: StructType, checks: Sequence[Check], by: Sequence[str]
) -> DataFrame:
    """Count rows, nulls and failures per group, pre-aggregating by the unique key if ``checks`` includes one."""
    keys = list(by)
    count_aliases = {}
    result_structs = []

    def register_count(count_sql: str) -> str:
        return f"coalesce(sum({count_aliases.setdefault(count_sql, f'count_{len(count_aliases)}')}), 0)"

    for check in checks:
        is_missing = (
            "true"
            if _get_field_type(schema, check.column_name) is None
            else f"{check.column_name} IS NULL"
        )
        missing_sql, failed_sql = (
            f"count_if(is_element AND ({condition}))"
            for condition in (is_missing, _get_failure_condition(check, schema))
        )
        if check.is_key and check.fits(schema):
            keys = _get_grouping_key(check, by)
            missing_sql = "0"
            failed_sql = "nullif(count(is_element), 1)"
        result_structs.append(f"""struct(
            {_build_labels_sql(check)},
            {register_count("count(is_element)")} AS element_count,
            {register_count(missing_sql)} AS missing_count,
            {register_count(failed_sql)} AS unexpected_count,
            {check.fits(schema)} AS fits
        )""")
    return (
        df.groupBy(*keys)
        .agg(
            *(
                F.expr(f"{count_sql} AS {alias}")
                for count_sql, alias in count_aliases.items()
            )
        )
        .groupBy(*by)
        .agg(F.expr(f"array({', '.join(result_structs)}) AS verdicts"))
        .selectExpr(*by, "inline(verdicts)")
    )


def _add_missing_group_columns(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {column: F.expr("string(NULL)") for column in by if column not in df.columns}
    )


def _format_value_sql(path: str, data_type: DataType | None) -> str:
    """Build SQL to format a value for display: nulls as ``null``, whole numbers with no decimal point or exponent."""
    if data_type is None:
        return "'null'"
    integer_sql = f"try_cast({path} AS DECIMAL(38, 0))"
    integer_branch = (
        f"IF({integer_sql} = {path}, string({integer_sql}), NULL), "
        if isinstance(data_type, FractionalType)
        else ""
    )
    return f"coalesce({integer_branch}string({path}), 'null')"


def _get_failure_condition(check: Check, schema: StructType) -> str:
    return check.fails if check.fits(schema) else "true"


def _get_grouping_key(check: Check, by: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*by, *check.needs]))


def _build_labels_sql(check: Check) -> str:
    return f"{literal(check.check_type)} AS check_type, {literal(check.column_name)} AS column_name"


def _format_failure_reason(check: Check) -> str:
    return f"{check.check_type}:{check.column_name}"


def _get_field_type(schema: StructType, path: str) -> DataType | None:
    data_type: DataType = schema
    for name in path.split("."):
        if not isinstance(data_type, StructType) or name not in data_type.names:
            return None
        data_type = data_type[name].dataType
    return data_type
