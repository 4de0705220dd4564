"""Training models on a feature table, singly or per cross-validation fold, and predicting with them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from demandcast.config import Calendar
from demandcast.functions.numeric import clip, row_mean
from demandcast.functions.sql import quoted, select, with_columns
from demandcast.models.binning import Binning
from demandcast.models.blocks import ORDERED_STAGES, ModelSpec
from demandcast.models.boosting import train_boosted_models, get_tree_module
from demandcast.models.fit_log import CheckpointLog, TrainingProgress
from demandcast.models.inputs import ModelInputs
from demandcast.models.passes import build_blocks
from demandcast.models.scoring import Forest, with_scores
from demandcast.models.settings import BoostingParams
from demandcast.operators.panel import IS_SCORE, IS_TRAIN
from demandcast.scale.parallel import run_in_parallel
from demandcast.scale.scratch import Workspace, create_scratch_folder
from demandcast.scale.workers import ship_library
from demandcast.sources.data_folder import DataFolder
from demandcast.sources.versions import Version, VersionedFolder


@dataclass(frozen=True)
class Model:
    """A trained model: its table of trees, its input encodings, and its held-out fold, if any.

    Symmetric trees have a ``depth`` and one row per tree. Leaf-wise trees have no ``depth`` and one row per node.
    """

    trees: DataFrame
    depth: int | None
    inputs: ModelInputs
    held_out: int | None
    progress: TrainingProgress

    def forest(self, df: DataFrame) -> Forest:
        """Return the forest for scoring ``df``. A fold's model skips rows from the folds it was trained on."""
        filter_by_fold = self.held_out is not None and "fold" in df.columns
        predicate = (
            f"coalesce(fold = {self.held_out}, true)" if filter_by_fold else "true"
        )
        return Forest(
            self.trees, self.depth, self.inputs.columns(self.held_out), predicate
        )

    def gains(self) -> DataFrame:
        """Return the ``feature`` and ``gain`` of every split."""
        if self.depth:
            return select(
                self.trees, "inline(arrays_zip(features, gains)) AS (feature, gain)"
            )
        return self.trees.filter("feature IS NOT NULL").select("feature", "gain")

    def save(self, version: Version) -> None:
        """Write the ``trees`` and ``encodings`` tables to a version that is being published."""
        metadata = {"depth": self.depth, "held_out": self.held_out}
        version.notes.update(
            model=metadata, inputs=self.inputs.notes, progress=asdict(self.progress)
        )
        run_in_parallel(
            self.inputs.spark,
            lambda: self.trees.write.parquet(f"{version.path}/trees"),
            lambda: self.inputs.copy_tables(f"{version.path}/encodings"),
        )

    @classmethod
    def load(cls, spark: SparkSession, version: Version) -> Model:
        return cls(
            trees=spark.read.parquet(f"{version.path}/trees"),
            inputs=ModelInputs.load(
                spark, f"{version.path}/encodings", version.notes["inputs"]
            ),
            progress=TrainingProgress(**version.notes["progress"]),
            **version.notes["model"],
        )


@dataclass(frozen=True)
class CheckpointConfig:
    """The ``folder`` for the checkpoint log. Training resumes from it if the settings and ``made_from`` are unchanged."""

    folder: str | None = None
    made_from: Sequence[str] = ()

    @classmethod
    def of_job(
        cls, inputs: DataFolder, output: str, calendar: Calendar
    ) -> CheckpointConfig:
        """Return a job's checkpoint config. Checkpoints stay valid while its panels and calendar are unchanged."""
        return cls(f"{output}/fits", [*inputs.panel_signature(), repr(calendar)])

    def named(self, name: str) -> CheckpointConfig:
        return replace(self, folder=self.folder and f"{self.folder}/{name}")


# Without a folder the log goes to scratch storage, which survives executor loss but not the end of the application.
NO_CHECKPOINT = CheckpointConfig()


@dataclass(frozen=True)
class TrainingData:
    """A materialised table with ``split``, ``row_id``, ``demand``, an optional ``fold``, and non-null ``features``.

    String features are treated as categorical.
    """

    rows: DataFrame
    features: Sequence[str]

    @property
    def labelled(self) -> DataFrame:
        return self.rows.filter(IS_TRAIN)

    @property
    def unlabelled(self) -> DataFrame:
        return self.rows.filter(IS_SCORE)

    @cached_property
    def folds(self) -> list[int]:
        folds = sorted(
            fold
            for (fold,) in self.labelled.select("fold").dropna().distinct().collect()
        )
        if len(folds) < 2:
            raise ValueError(
                "cross-validation needs labelled rows in at least two folds"
            )
        return folds

    def fit(
        self, settings: BoostingParams, checkpoint: CheckpointConfig = NO_CHECKPOINT
    ) -> Model:
        """Train one model on all training rows."""
        return self.fit_together({None: settings}, checkpoint)[None]

    def fit_folds(
        self, settings: BoostingParams, checkpoint: CheckpointConfig = NO_CHECKPOINT
    ) -> dict[int, Model]:
        """For each non-empty fold, train a model on the other folds and validate it on that fold."""
        return self.fit_together(self.by_fold(settings), checkpoint)

    def by_fold(self, settings: BoostingParams) -> dict[int | None, BoostingParams]:
        return {fold: settings.for_fold(fold) for fold in self.folds}

    def fit_together(
        self,
        settings_by_fold: Mapping[int | None, BoostingParams],
        checkpoint: CheckpointConfig = NO_CHECKPOINT,
    ) -> dict[int | None, Model]:
        """Train models of the same tree type in shared passes, keyed by held-out fold (``None`` for no holdout)."""
        spark = self.rows.sparkSession
        first_settings = next(iter(settings_by_fold.values()))
        if any(
            (get_tree_module(other), other.bins)
            != (get_tree_module(first_settings), first_settings.bins)
            for other in settings_by_fold.values()
        ):
            raise ValueError(
                "models that are fitted together share their kind of tree and their bins"
            )
        ship_library(spark)
        checkpoint_folder = VersionedFolder(
            spark, checkpoint.folder or create_scratch_folder(spark, "fit")
        )
        signature = [*checkpoint.made_from, *self.features, repr(settings_by_fold)]
        if checkpoint_folder.is_made_from(signature):
            version = checkpoint_folder.current()
            log = CheckpointLog(
                spark, version.path, get_tree_module(first_settings).COLUMNS
            )
        else:
            with checkpoint_folder.publish(made_from=signature) as version:
                log = self._start(settings_by_fold, version)

        inputs = ModelInputs.load(
            spark, f"{version.path}/encodings", version.notes["inputs"]
        )
        binning = Binning(**version.notes["binning"])
        feature_metadata = [
            {
                binning.place_of(column): (name, binning.bins[column])
                for name, column in inputs.columns(fold).items()
            }
            for fold in settings_by_fold
        ]
        progress = train_boosted_models(
            log, _build_model_specs(settings_by_fold, inputs, binning), feature_metadata
        )
        trees_df, models = log.trees(), {}
        for model_idx, ((fold, settings), model_progress) in enumerate(
            zip(settings_by_fold.items(), progress)
        ):
            model_trees_df = trees_df.filter(
                f"model = {model_idx} AND tree_no <= {model_progress.n_kept}"
            ).drop("model")
            models[fold] = Model(
                model_trees_df, settings.depth, inputs, fold, model_progress
            )
        return models

    def _start(
        self, settings_by_fold: Mapping[int | None, BoostingParams], version: Version
    ) -> CheckpointLog:
        """Encode and bin the training rows, and write them as the first checkpoint of a new log."""
        settings = next(iter(settings_by_fold.values()))
        encodings_path = f"{version.path}/encodings"
        fold_expr = "fold" if "fold" in self.rows.columns else "int(NULL)"
        train_df = select(
            self.labelled,
            "split",
            "row_id",
            "demand",
            *map(quoted, self.features),
            fold=fold_expr,
        )
        if not (n_rows := train_df.count()):
            raise ValueError("there are no labelled rows to learn from")
        inputs, category_values = ModelInputs.learn(
            train_df,
            encodings_path,
            self.features,
            list(settings_by_fold),
            by_sets=bool(settings.leaves),
        )
        columns = dict.fromkeys(
            inputs.columns(fold)[name]
            for name in self.features
            for fold in settings_by_fold
        )

        log = CheckpointLog(
            inputs.spark, version.path, get_tree_module(settings).COLUMNS, n_rows
        )
        with Workspace("training") as workspace:
            if inputs.encoded:
                train_df = workspace.store(
                    inputs.for_scoring(train_df)
                    if settings.leaves
                    else inputs.in_shuffled_order(train_df)
                )
            binning = Binning.learn(
                train_df,
                [name for name in columns if name not in category_values],
                category_values,
                settings.bins,
            )
            log.add(
                [],
                [TrainingProgress() for _ in settings_by_fold],
                build_blocks(
                    train_df,
                    binning,
                    _build_model_specs(settings_by_fold, inputs, binning),
                ),
            )
        version.notes.update(inputs=inputs.notes, binning=asdict(binning))
        return log


def predict(
    models: Iterable[Model], df: DataFrame, *, vectorised: bool = False
) -> DataFrame:
    """Add a ``prediction`` column from models that were trained together, clipping each model's output to [0, 1].

    Rows with a ``fold`` get the out-of-fold prediction; all other rows get the mean over all models.
    ``vectorised`` scores symmetric trees in an Arrow UDF instead of SQL, with the same result.
    """
    first_model, *other_models = models
    forests = {
        f"_model_{i}": model.forest(df)
        for i, model in enumerate((first_model, *other_models))
    }
    scored_df = with_scores(
        first_model.inputs.for_scoring(df), forests, vectorised=vectorised
    )
    return select(
        scored_df,
        *map(quoted, df.columns),
        prediction=row_mean([f"({clip(name)})" for name in forests]),
    )


def predict_forecast(
    models: Iterable[Model], df: DataFrame, *, vectorised: bool = False
) -> DataFrame:
    """Score feature rows and return the predictions in the forecast schema, ``(row_id, demand)``."""
    return select(
        predict(models, df, vectorised=vectorised), "row_id", demand="prediction"
    )


def compute_loss_curves(data: TrainingData, settings: BoostingParams) -> DataFrame:
    """Return the mean training and held-out loss for each fold and number of trees.

    ``is_stopping_point`` marks the best iteration when early stopping triggered, that is, when ``patience`` further
    trees did not improve on it. A fold that reached the maximum number of trees first has no stopping point.
    """
    records = [
        (
            fold,
            n_trees,
            training_loss,
            held_out_loss,
            n_trees == progress.n_kept <= progress.n_grown - settings.patience,
        )
        for fold, progress in (
            (fold, model.progress) for fold, model in data.fit_folds(settings).items()
        )
        for n_trees, (training_loss, held_out_loss) in enumerate(
            zip(progress.training_losses, progress.held_out_losses), 1
        )
    ]
    table = pa.table(
        list(zip(*records)),
        ["fold", "n_trees", "training_loss", "held_out_loss", "is_stopping_point"],
    )
    return with_columns(
        data.rows.sparkSession.createDataFrame(table),
        fold="int(fold)",
        n_trees="int(n_trees)",
    )


def _build_model_specs(
    settings_by_fold: Mapping[int | None, BoostingParams],
    inputs: ModelInputs,
    binning: Binning,
) -> list[ModelSpec]:
    offsets = accumulate(
        (
            ORDERED_STAGES if settings.ordered else 1
            for settings in settings_by_fold.values()
        ),
        initial=0,
    )
    return [
        ModelSpec(
            settings,
            fold,
            binning.layout(inputs.columns(fold).values()),
            slice(*prediction_bounds),
        )
        for (fold, settings), prediction_bounds in zip(
            settings_by_fold.items(), pairwise(offsets)
        )
    ]
