"""Winning-seed classifiers, fitted together: naive Bayes on three feature sets, and a random forest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from seedline.functions.seeds import SEEDS
from seedline.models.cells import Cells
from seedline.models.forest import TREES, MaxDepth, Forest
from seedline.models.model_store import ModelStore, fingerprint
from seedline.models.naive_bayes import NaiveBayes, count_feature_values
from seedline.session import run_in_parallel
from seedline.sources.store import StoredTable

LABEL_COLUMN = "winning_seed"

# Team names come first: only their lookup joins may need a shuffle, and each lookup widens the rows.
FEATURE_SETS = {
    "seeds": ("high_seed", "low_seed"),
    "teams": ("favorite", "underdog", "high_seed", "low_seed"),
    "all": ("favorite", "underdog", "high_seed", "low_seed", "round", "region"),
}
BAYES_FEATURES = FEATURE_SETS["all"]
FOREST_FEATURES = ("high_seed", "low_seed", "round", "region")

MODELS = (*(f"bayes_{name}" for name in FEATURE_SETS), "forest")


@dataclass(frozen=True)
class SeedModels:
    """The fitted ``bayes`` and ``forest`` models, plus the ``counts`` shared by all three naive Bayes variants."""

    counts: DataFrame
    bayes: NaiveBayes
    forest: Forest

    @classmethod
    def fit(
        cls,
        games_df: DataFrame,
        trees: int = TREES,
        depth: MaxDepth = None,
        models: ModelStore | None = None,
    ) -> SeedModels:
        """Fit on all historical game features in ``games_df``, reusing any results already stored in ``models``."""
        models = models or ModelStore(games_df.sparkSession)

        def fit_bayes() -> tuple[DataFrame, NaiveBayes]:
            data_fingerprint = fingerprint(games_df, [LABEL_COLUMN, *BAYES_FEATURES])
            counts_df = models.fetch(
                "naive_bayes",
                lambda: count_feature_values(games_df, LABEL_COLUMN, BAYES_FEATURES),
                rows=data_fingerprint,
            )
            return counts_df, NaiveBayes(counts_df, LABEL_COLUMN, SEEDS)

        def fit_forest() -> Forest:
            return Forest.fit(
                Cells.count(games_df, LABEL_COLUMN, FOREST_FEATURES),
                trees,
                depth,
                models=models,
            )

        (counts_df, bayes), forest = run_in_parallel(
            games_df.sparkSession, fit_bayes, fit_forest
        )
        return cls(counts_df, bayes, forest)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SeedModels:
        """Load the models most recently saved in ``model_dir``."""
        counts_df = StoredTable(spark, f"{model_dir}/naive_bayes").read()
        return cls(
            counts_df,
            NaiveBayes(counts_df, LABEL_COLUMN, SEEDS),
            Forest.load(spark, f"{model_dir}/forest"),
        )

    def save(self, model_dir: str) -> None:
        """Overwrite the models in ``model_dir``. Both are saved with their category levels."""
        self.forest.save(f"{model_dir}/forest")
        StoredTable(self.counts.sparkSession, f"{model_dir}/naive_bayes").replace(
            self.counts
        )

    def predict(self, games_df: DataFrame) -> DataFrame:
        """Add a prediction for each of ``MODELS``, the six-feature model's ``posterior`` and the forest's ``support``.

        No label column is required. Models fitted on empty data return no rows.
        """
        predictions_df = self.bayes.predict(self.forest.predict(games_df), FEATURE_SETS)
        bayes_exprs = [f"`{name}`.predicted AS bayes_{name}" for name in FEATURE_SETS]
        return predictions_df.selectExpr(
            *games_df.columns,
            *bayes_exprs,
            "`all`.posterior",
            "predicted AS forest",
            "support",
        )
