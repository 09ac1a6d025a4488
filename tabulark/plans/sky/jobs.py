"""Sky-object jobs that run on the tables in ``data_dir``.

Unless noted otherwise, jobs use only *valid* objects, those with all six features measured. Jobs that take ``output``
write their models, tables and reports to a new directory under it, or under the shared directory by default.
"""

from __future__ import annotations

import statistics

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from tabulark.functions.randomness import DEFAULT_SEED
from tabulark.ml.learner import ABSENT_CLASS_SCORE, Learner
from tabulark.ml.metrics import accuracy
from tabulark.ml.stacking import BaseLayer
from tabulark.ml.stage import fit_transform
from tabulark.ml.tuning import (
    Grid,
    SearchResult,
    cross_predict,
    expand,
    grid_search,
    score_table,
)
from tabulark.operators.neighbors import find_nearest_neighbors
from tabulark.operators.profiling import approximate_fences
from tabulark.operators.reshape import melt, stack
from tabulark.operators.splits import is_train
from tabulark.plans.sky import components, objects
from tabulark.plans.sky.classifiers import (
    BASE_MODELS,
    BOOSTING_FOLDS,
    DEFAULT_GRIDS,
    FULL_GRIDS,
    SEARCH_FOLDS,
    classifier,
    with_folds,
)
from tabulark.plans.sky.objects import CLASS_NAMES, FEATURES, NUM_NEIGHBORS, OBJECT_ID
from tabulark.plans.sky.workflow import compare_classifiers
from tabulark.sources.csv_files import read_csv
from tabulark.sources.tables import create_literal_table, read_table
from tabulark.workspace import JobRun, checkpoint

_IMPORTANCE_SCHEMA = "feature string, importance double"


def csv_load(spark: SparkSession, csv_dir: str, output: str | None = None) -> DataFrame:
    """Load objects from CSV, drop rows with failed measurements, and write the features and label."""
    run = JobRun(spark, "sky_csv_load", output)
    observation = Observation()
    labelled_df = objects.with_label(read_csv(spark, csv_dir, objects.SCHEMA))
    observed_df = labelled_df.observe(
        observation, count_if(~objects.has_no_failed_measurement()).alias("failed")
    )
    written_df = run.write(
        "objects", observed_df.filter(objects.has_no_failed_measurement())
    )
    run.report("sentinel_rows_dropped", observation.get["failed"])
    return written_df


def holdout_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Hold out a random 33% of all objects, including invalid ones, as the test set."""
    return objects.with_split(
        _read_labelled_objects(spark, data_dir).select(OBJECT_ID, "label"), seed
    )


def class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance and per-class summary statistics for each feature."""
    return objects.class_profile(_read_valid_objects(spark, data_dir))


def quartile_fences_approx(
    spark: SparkSession, data_dir: str, multiplier: float = 1.5
) -> DataFrame:
    """Approximate each feature's quartiles and IQR fences with a quantile sketch, using two scans and no sort."""
    return approximate_fences(
        melt(_read_valid_objects(spark, data_dir), [], FEATURES, "feature"),
        ["feature"],
        multiplier,
    )


def neighbors_approx(
    spark: SparkSession, data_dir: str, slack: float = 0.5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Find 20 approximate nearest neighbours per object, each within ``1 + slack`` times the true distance at its rank."""
    return find_nearest_neighbors(
        _read_valid_objects(spark, data_dir),
        OBJECT_ID,
        FEATURES,
        NUM_NEIGHBORS,
        slack,
        seed,
    )


def lof_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each object's local outlier factor (LOF) and flag inliers in ``is_kept``."""
    lof_df = checkpoint(
        objects.compute_outlier_factors(_read_valid_objects(spark, data_dir))
    )
    JobRun(spark, "lof_filter", output).report(
        "outliers_removed", lof_df.filter(~col("is_kept")).count()
    )
    return lof_df


def smote_balance(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Balance the classes with SMOTE, which interpolates synthetic rows between same-class neighbours."""
    balanced_df = objects.balance_classes(_read_valid_objects(spark, data_dir), seed)
    versions = {
        "before": balanced_df.filter(~col("is_synthetic")),
        "after": balanced_df,
    }
    combined_df = stack(
        df.withColumn("version", lit(name)) for name, df in versions.items()
    )
    agg_exprs = [
        expr(f"{name}(value)").alias(name)
        for name in ("count", "mean", "std", "min", "max")
    ]
    summary_df = (
        melt(combined_df, ["version", "label"], FEATURES, "feature")
        .groupBy("version", "label", "feature")
        .agg(*agg_exprs)
    )
    JobRun(spark, "smote_balance", output).report_table("class_statistics", summary_df)
    return balanced_df


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three principal components of the standardised features and their explained variance."""
    return components.explained_variance(_read_valid_objects(spark, data_dir))


def balanced_pca_variance(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run PCA on the classifiers' training data: the train split after outlier removal and class balancing."""
    train_df = objects.with_split(_read_valid_objects(spark, data_dir), seed).filter(
        is_train()
    )
    return components.explained_variance(
        objects.balance_classes(objects.remove_outliers(train_df), seed)
    )


def pca_clusters(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Project the objects onto the top three principal components and group them into three k-means clusters."""
    return components.clustered_scores(_read_valid_objects(spark, data_dir), seed)


def preprocessing(
    spark: SparkSession,
    data_dir: str,
    multiplier: float = 1.5,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Min-max scale the features, add a cluster feature and flag the rows within the IQR fences."""
    model, preprocessed_df = fit_transform(
        objects.build_preprocessing_stages(seed, multiplier),
        _read_valid_objects(spark, data_dir),
    )
    model.save(JobRun(spark, "sky_preprocessing", output).path("model"))
    return preprocessed_df.select(OBJECT_ID, *FEATURES, "cluster", "is_kept")


def forest_search(
    spark: SparkSession,
    data_dir: str,
    grid: Grid = FULL_GRIDS["random_forest"],
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Rank random forest hyperparameters by cross-validated accuracy; save the best model and its feature importances."""
    run = JobRun(spark, "forest_search", output)
    result = _search(
        _read_valid_objects(spark, data_dir),
        classifier("random_forest", seed),
        grid,
        SEARCH_FOLDS,
        run,
    )
    run.write(
        "importances",
        create_literal_table(
            spark, result.model.importances().items(), _IMPORTANCE_SCHEMA
        ),
    )
    rows = [
        (
            *candidate.learner.settings().values(),
            sum(score.rows for score in candidate.scores),
            candidate.mean,
            candidate.deviation,
            1 + sum(other.mean > candidate.mean for other in result.candidates),
        )
        for candidate in result.candidates
    ]
    schema = "trees int, max_depth int, min_leaf_rows int, row_count long, mean_accuracy double, std_accuracy double"
    return create_literal_table(spark, rows, f"{schema}, place int")


def forest_training(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a random forest on the train split, save it for scoring, and return its feature importances."""
    model = classifier("random_forest", seed).fit(
        objects.with_split(_read_valid_objects(spark, data_dir), seed).filter(
            is_train()
        )
    )
    PipelineModel([model]).save(
        model_path or JobRun(spark, "forest_training").path("model")
    )
    return create_literal_table(spark, model.importances().items(), _IMPORTANCE_SCHEMA)


def logistic_search(
    spark: SparkSession,
    data_dir: str,
    grid: Grid = FULL_GRIDS["logistic"],
    output: str | None = None,
) -> DataFrame:
    """Tune a three-class logistic regression's regularization by cross-validation; return one row per ``c`` and fold."""
    run = JobRun(spark, "logistic_search", output)
    result = _search(
        _read_scaled_inliers(spark, data_dir),
        classifier("logistic", DEFAULT_SEED),
        grid,
        SEARCH_FOLDS,
        run,
    )
    rows = [
        (candidate.learner.c, *score, candidate.mean, candidate.learner is result.best)
        for candidate in result.candidates
        for score in candidate.scores
    ]
    schema = "c double, fold int, fold_rows long, accuracy double, mean_accuracy double, is_best boolean"
    return create_literal_table(spark, rows, schema)


def logistic_weights(spark: SparkSession, data_dir: str, c: float = 100.0) -> DataFrame:
    """Fit a logistic regression on the scaled features and return each class's coefficients and intercept."""
    model = classifier("logistic", DEFAULT_SEED, c=c).fit(
        _read_scaled_inliers(spark, data_dir)
    )
    rows = [
        (label, CLASS_NAMES[label], feature, weight)
        for label, (weights, intercept) in enumerate(
            zip(model.weights, model.intercepts)
        )
        if intercept != ABSENT_CLASS_SCORE
        for feature, weight in zip((*FEATURES, "intercept"), (*weights, intercept))
    ]
    return create_literal_table(
        spark, rows, "label int, class_name string, feature string, weight double"
    )


def adaboost_cv(
    spark: SparkSession,
    data_dir: str,
    rounds: int = 500,
    learning_rate: float = 0.2,
    max_depth: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Cross-validate AdaBoost with shallow trees and return each object's out-of-fold prediction."""
    learner = classifier(
        "adaboost",
        DEFAULT_SEED,
        rounds=rounds,
        learning_rate=learning_rate,
        max_depth=max_depth,
    )
    return _cross_validate(
        _read_valid_objects(spark, data_dir),
        learner,
        JobRun(spark, "adaboost_cv", output),
    )


def gradient_boosting_cv(
    spark: SparkSession,
    data_dir: str,
    rounds: int = 500,
    learning_rate: float = 0.1,
    max_depth: int = 2,
    patience: int = 20,
    output: str | None = None,
) -> DataFrame:
    """Cross-validate gradient boosting with early stopping and return each object's out-of-fold prediction."""
    params = {
        "rounds": rounds,
        "learning_rate": learning_rate,
        "max_depth": max_depth,
        "patience": patience,
    }
    learner = classifier("gradient_boosting", DEFAULT_SEED, **params)
    return _cross_validate(
        _read_valid_objects(spark, data_dir),
        learner,
        JobRun(spark, "gradient_boosting_cv", output),
    )


def regularized_boosting(
    spark: SparkSession,
    data_dir: str,
    grid: Grid | None = None,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Classify with L1/L2-regularized boosted trees, running a grid search first if ``grid`` is given."""
    run = JobRun(spark, "regularized_boosting", output)
    split_df = objects.with_split(_read_valid_objects(spark, data_dir), seed)
    learner = classifier("regularized_boosting", seed)
    if grid:
        result = _search(
            split_df.filter(is_train()), learner, grid, BOOSTING_FOLDS, run
        )
        learner, model = result.best, result.model
    else:
        model = learner.fit(split_df.filter(is_train()))
        PipelineModel([model]).save(run.path("model"))
    run.report("setting", learner.settings())
    return _classify(split_df, model, run)


def stacking(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Classify with boosted trees stacked on the out-of-fold probabilities of three base classifiers."""
    run = JobRun(spark, "stacking", output)
    split_df = objects.with_split(_read_valid_objects(spark, data_dir), seed)
    train_df = with_folds(split_df.filter(is_train()), SEARCH_FOLDS)
    base_layer = BaseLayer(train_df, [classifier(name, seed) for name in BASE_MODELS])
    model = base_layer.stack(classifier("regularized_boosting", seed))
    model.save(run.path("model"))
    return _classify(split_df, model, run)


def classification_workflow(
    spark: SparkSession,
    data_dir: str,
    grids: dict[str, Grid] = DEFAULT_GRIDS,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Train six classifiers from raw data and compare them on the test set. Pass ``FULL_GRIDS`` for a wider search."""
    run = JobRun(spark, "classification_workflow", output)
    return compare_classifiers(
        _read_labelled_objects(spark, data_dir), DEFAULT_GRIDS | grids, seed, run
    )


def _read_labelled_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return objects.with_label(read_table(spark, data_dir, "sky_objects"))


def _read_valid_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_labelled_objects(spark, data_dir).filter(objects.has_valid_features())


def _read_scaled_inliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_transform(
        objects.build_scaling_stages(), _read_valid_objects(spark, data_dir)
    )[1].filter("is_kept")


def _search(
    rows: DataFrame, learner: Learner, grid: Grid, num_folds: int, run: JobRun
) -> SearchResult:
    results = grid_search(with_folds(rows, num_folds), {run.job: expand(learner, grid)})
    run.write("fold_scores", score_table(run.spark, results))
    PipelineModel([results[run.job].model]).save(run.path("model"))
    return results[run.job]


def _cross_validate(rows: DataFrame, learner: Learner, run: JobRun) -> DataFrame:
    out_of_fold_df = cross_predict(with_folds(rows, BOOSTING_FOLDS), learner)
    predictions_df = run.write(
        "predictions", out_of_fold_df.select(OBJECT_ID, "label", "fold", "prediction")
    )
    fold_scores = dict(predictions_df.groupBy("fold").agg(accuracy("label")).collect())
    run.report(
        "accuracy",
        {
            "mean": statistics.fmean(fold_scores.values()),
            "deviation": statistics.pstdev(fold_scores.values()),
        },
    )
    fold_scores_df = create_literal_table(
        run.spark, fold_scores.items(), "fold int, fold_accuracy double"
    )
    return predictions_df.join(fold_scores_df, "fold").select(
        *predictions_df.columns, "fold_accuracy"
    )


def _classify(rows: DataFrame, model: Model, run: JobRun) -> DataFrame:
    probability_cols = [
        col("probability")[label].alias(f"proba_{label}")
        for label in range(len(CLASS_NAMES))
    ]
    scored_df = model.transform(rows).select(
        OBJECT_ID, "split", "label", "prediction", *probability_cols
    )
    predictions_df = run.write("predictions", scored_df)
    run.report(
        "accuracy",
        dict(predictions_df.groupBy("split").agg(accuracy("label")).collect()),
    )
    return predictions_df
