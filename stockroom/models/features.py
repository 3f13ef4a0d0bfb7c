"""Turning dirty records into features of a linear model, and holding out the latest month."""

import json
import warnings
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, from_json, get, lit, unwrap_udt, zip_with

from stockroom.functions.numbers import is_amount
from stockroom.functions.times import month_start
from stockroom.operators.frames import derive

# The values of all categories share this many weights, so a model's size doesn't depend on the data.
CATEGORY_BUCKETS = 1 << 14


class ConvergenceWarning(UserWarning):
    """A fit used all the iterations that it was allowed, so its result may not be the best."""


def warn_unless_converged(model: str, iterations: int, allowed: int) -> None:
    """Issue a ``ConvergenceWarning`` for a fit that was stopped."""
    if iterations >= allowed:
        warnings.warn(
            f"{model} did not converge in {allowed} iterations",
            ConvergenceWarning,
            stacklevel=3,
        )


def with_train_test_split(raw: DataFrame, labelled: str) -> DataFrame:
    """Add ``row_role``: ``open`` unless ``labelled`` holds, ``test`` in the table's latest month, else ``train``."""
    (latest,) = raw.selectExpr(month_start("max(inserted_at)")).first()
    is_latest = f"inserted_at >= TIMESTAMP_NTZ '{latest}'" if latest else "false"
    return derive(
        raw,
        row_role=f"CASE WHEN {labelled} THEN if({is_latest}, 'test', 'train') ELSE 'open' END",
    )


@dataclass(frozen=True)
class Features:
    """SQL ``terms`` that give every row a finite number each, and ``categories`` whose values are hashed.

    Every value counts, however rare. It is the learner's penalty that keeps a value with few rows near the average.
    """

    terms: Sequence[str]
    categories: Sequence[str]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        numbers: Sequence[str],
        categories: Sequence[str],
        linear: Sequence[str] = (),
    ) -> "Features":
        """Standardized logarithms of ``numbers``, and an indicator for each value of ``categories``.

        A number that is null, negative or infinite counts as average. Those in ``linear`` also enter
        without the logarithm, for effects that are proportional to them.
        """
        logs = {
            name: f"CASE WHEN {is_amount(name)} THEN ln({name} + 0.1D) END"
            for name in numbers
        }
        moments = train.selectExpr(
            *(f"array(avg({log}), stddev_pop({log}))" for log in logs.values())
        ).first()
        terms = []
        for (name, log), (mean, spread) in zip(logs.items(), moments):
            centred = f"coalesce({log} - {mean or 0}D, 0)"
            terms += [
                f"{centred} / {spread or 1}D",
                *([f"exp({centred})"] if name in linear else []),
            ]
        return cls(terms, categories)

    def add_to(self, rows: DataFrame) -> DataFrame:
        """Add the sparse vector ``features``, which learners take."""
        terms = {f"_term_{number}": term for number, term in enumerate(self.terms)}
        hasher = FeatureHasher(
            inputCols=list(self.categories),
            outputCol="_hashed",
            numFeatures=CATEGORY_BUCKETS,
        )
        assembler = VectorAssembler(inputCols=[*terms, "_hashed"], outputCol="features")
        assembled = assembler.transform(hasher.transform(derive(rows, **terms)))
        # The assembler describes every bucket in the column's metadata, which each later plan would carry along.
        return assembled.withMetadata("features", {}).drop(*terms, "_hashed")


def weighted_sum(weights: Iterable[float], intercept: float) -> Column:
    """A fitted linear model's value for the sparse ``features``.

    A model's own ``transform`` would send its training summary, and with it the session, to the executors.
    """
    vector = unwrap_udt("features")
    listed = from_json(lit(json.dumps(list(weights))), "array<double>")
    terms = zip_with(
        vector["indices"],
        vector["values"],
        lambda index, value: get(listed, index) * value,
    )
    return aggregate(terms, lit(intercept), lambda total, term: total + term)
