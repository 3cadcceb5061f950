"""Statistics and imputation for samples that are known to fit in a single array value.

Catalyst may inline an expression into a lambda that references it, and then evaluates it once per
element. Pass per-array results to lambdas with ``transform_with_argument`` instead of capturing them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyloom.functions.normality import MIN_MOMENT_TEST_SIZE
from tidyloom.functions.rules import CleaningRules, interpolate_linear


def transform_with_argument(
    values: Column | str, argument: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(element, argument)`` to every element, evaluating ``argument`` once per array."""
    return F.zip_with(values, F.array_repeat(argument, F.size(values)), func)


def _average_sql(values: str, term: str) -> str:
    return f"try_divide(aggregate({values}, 0D, (total, x) -> total + {term}), n)"


def _subtract_sql(values: str, amount: str) -> str:
    return (
        f"zip_with({values}, array_repeat({amount}, int(n)), (x, amount) -> x - amount)"
    )


def _shape_moments_sql(prefix: str) -> dict[str, str]:
    deviations = f"_{prefix}deviations"
    variance = f"{prefix}var_pop"
    return {
        f"{prefix}skew_pop": f"try_divide({_average_sql(deviations, 'x * x * x')}, pow({variance}, 1.5D))",
        f"{prefix}kurt_pop": f"try_divide({_average_sql(deviations, 'x * x * x * x')}, pow({variance}, 2D)) - 3D",
    }


def _quantile_sql(probability: float) -> str:
    position = f"({probability}D * (n - 1))"
    low, high = (
        f"get(sample, int({rounding}({position})))" for rounding in ("floor", "ceil")
    )
    return f"{low} + ({high} - {low}) * ({position} - floor({position}))"


def summarize_samples(
    df: DataFrame, probabilities: Mapping[str, float], rules: CleaningRules, tails: bool
) -> DataFrame:
    """Replace the ``sample`` array column with the base statistics of ``statistics.describe``.

    Each array must be sorted and contain no missing values.
    """
    projections = [
        {
            "n": "bigint(size(sample))",
            "min_value": "get(sample, 0)",
            "max_value": "try_element_at(sample, -1)",
        },
        {
            "mean": f"if(min_value = max_value, min_value, {_average_sql('sample', 'x')})",
            "few_values": f"if(n < {MIN_MOMENT_TEST_SIZE}, sample, NULL)",
            **{
                name: _quantile_sql(probability)
                for name, probability in probabilities.items()
            },
        },
        {"_deviations": _subtract_sql("sample", "mean")},
        {
            "var_pop": _average_sql("_deviations", "x * x"),
            "mean_abs_dev": _average_sql("_deviations", "abs(x)"),
        },
        _shape_moments_sql(""),
    ]
    if tails:
        abs_deviations = f"transform({_subtract_sql('sample', 'median')}, x -> abs(x))"
        excess = _subtract_sql(
            abs_deviations, f"{rules.extreme_deviations}D * mean_abs_dev"
        )
        projections[0]["_logs"] = "transform(sample, x -> log1p(x))"
        projections[2]["_log_deviations"] = _subtract_sql(
            "_logs", _average_sql("_logs", "x")
        )
        projections[3]["log_var_pop"] = _average_sql("_log_deviations", "x * x")
        projections[4].update(
            _shape_moments_sql("log_"),
            n_extreme=f"bigint(size(filter({excess}, x -> x > 0)))",
        )
    for projection in projections:
        df = df.selectExpr(
            "*", *[f"{sql} AS {name}" for name, sql in projection.items()]
        )
    return df.drop("sample", "_deviations", "_logs", "_log_deviations")


def array_mode(values: Column | str) -> Column:
    """Return the most frequent non-null string in an array, choosing the smallest on a tie."""
    null_string = F.lit(None).cast("string")

    def build_state(
        last: Column, run_length: Column, mode: Column, mode_count: Column
    ) -> Column:
        return F.struct(
            last.alias("last"),
            run_length.alias("run"),
            mode.alias("best"),
            mode_count.alias("best_run"),
        )

    def update_state(acc: Column, value: Column) -> Column:
        run_length = F.when(value == acc["last"], acc["run"] + 1).otherwise(1)
        mode = F.when(run_length > acc["best_run"], value).otherwise(acc["best"])
        return build_state(
            value, run_length, mode, F.greatest(run_length, acc["best_run"])
        )

    initial_state = build_state(null_string, F.lit(0), null_string, F.lit(0))
    return F.aggregate(
        F.sort_array(F.array_compact(values)), initial_state, update_state
    )["best"]


def interpolate_array(
    values: Column,
    entities: Column,
    before: Column | None = None,
    after: Column | None = None,
) -> Column:
    """Fill nulls within each entity by linear interpolation over array positions.

    ``entities`` holds the entity label of each element. Elements with the same label must be contiguous.

    If the array is a slice of a longer sequence, ``before`` and ``after`` are the nearest non-null elements outside
    it, given as structs of a ``value``, its ``label`` and its index ``at``, relative to the start of the array.
    """

    def fill_nulls(inputs: Column) -> Column:
        numbers = inputs["numbers"]
        labels = inputs["labels"]
        valid_indices = F.array_compact(
            F.transform(numbers, lambda value, idx: F.when(value.isNotNull(), idx))
        )

        def get_neighbour(
            target_idx: Column, idx: Column, fallback: Column | None
        ) -> dict[str, Column]:
            point = {
                "at": idx,
                "value": F.get(numbers, idx),
                "label": F.get(labels, idx),
            }
            if fallback is not None:
                in_bounds = point["value"].isNotNull()
                point = {
                    name: F.when(in_bounds, field).otherwise(fallback[name])
                    for name, field in point.items()
                }
            return {
                "at": point["at"],
                "value": F.when(
                    point["label"].eqNullSafe(F.get(labels, target_idx)), point["value"]
                ),
            }

        def fill_segment(start: Column, end: Column) -> Column:
            def interpolate_at(idx: Column) -> Column:
                estimate = interpolate_linear(
                    idx,
                    get_neighbour(idx, start, before),
                    get_neighbour(idx, end, after),
                )
                return F.coalesce(F.get(numbers, idx), estimate)

            return F.transform(F.sequence(start + 1, end), interpolate_at)

        starts = F.concat(F.array(F.lit(-1)), valid_indices)
        ends = F.concat(valid_indices, F.array(F.size(numbers)))
        return F.slice(
            F.flatten(F.zip_with(starts, ends, fill_segment)), 1, F.size(numbers)
        )

    return F.transform(
        F.array(F.struct(values.alias("numbers"), entities.alias("labels"))), fill_nulls
    )[0]
