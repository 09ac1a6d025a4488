"""Life-expectancy jobs over the tables in ``data_dir``.

Jobs that accept ``output`` write their models, tables and reports to a new subdirectory of it (by default, of the
shared directory). Regression jobs use default hyperparameters unless given a ``grid``, such as one of ``FULL_GRIDS``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, col, lit, posexplode

from tabulark.functions.randomness import DEFAULT_SEED
from tabulark.functions.vectors import point
from tabulark.ml.blocks import REMAINDER_MODES, FeatureBlock, fit_blocks
from tabulark.ml.imputation import NeighborImputer
from tabulark.ml.learner import Predictor
from tabulark.ml.metrics import regression_metrics, rmse
from tabulark.ml.outliers import IsolationForest
from tabulark.ml.stage import Features
from tabulark.ml.tuning import Grid, SearchResult, score_table
from tabulark.operators import inference, profiling
from tabulark.operators.neighbors import APPROXIMATE_SLACK
from tabulark.operators.reshape import melt, get_numeric_columns, pivot_means, stack
from tabulark.operators.splits import is_train
from tabulark.plans.health import exploration, recipes, regressors
from tabulark.plans.health.panel import (
    CSV_SCHEMA,
    MEASURES,
    ROW_ID,
    STATUSES,
    TARGET,
    BIMODAL_MEASURES,
    MEASURES_WITH_NULLS,
    split_panel,
)
from tabulark.plans.health.regressors import (
    DEFAULT_GRIDS,
    FULL_GRIDS,
    LINEAR_FOLDS,
    TREE_FOLDS,
    labelled,
    regressor,
)
from tabulark.plans.health.workflow import compare_regressors
from tabulark.session import run_concurrently
from tabulark.sources.csv_files import read_csv
from tabulark.sources.tables import create_literal_table, read_table
from tabulark.workspace import JobRun, checkpoint

_NODE_SCHEMA = (
    "tree_no int, node_no int, parent_no int, feature string, threshold double, "
    "row_count long, value double, vote_weight double"
)


def csv_load(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read the panel from CSV files with inconsistently formatted headers into typed snake_case columns."""
    return read_csv(spark, csv_dir, CSV_SCHEMA)


def gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and missing-value statistics of every column, including string columns."""
    return profiling.gap_profile(_read_panel(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts, moments, exact quartiles and skewness for every measure."""
    return exploration.column_profile(_read_panel(spark, data_dir))


def histograms(
    spark: SparkSession, data_dir: str, bins: int = 30, containing: str = ""
) -> DataFrame:
    """Compute histograms to show which measures need a transform. ``containing`` filters the measures by name."""
    panel_df = _read_panel(spark, data_dir)
    measures = get_numeric_columns(
        panel_df, without=[ROW_ID, "year"], containing=containing
    )
    return profiling.histogram(melt(panel_df, [], measures), ["column_name"], bins)


def density_curves(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = BIMODAL_MEASURES
) -> DataFrame:
    """Compute kernel density estimates for ``columns``, by default the bimodal measures."""
    return profiling.kernel_density(
        melt(_read_panel(spark, data_dir), [], columns), ["column_name"]
    )


def density_histograms(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = BIMODAL_MEASURES
) -> DataFrame:
    """Compute density-normalised histograms with automatic binning, for plotting alongside ``density_curves``."""
    return profiling.density_histogram(
        melt(_read_panel(spark, data_dir), [], columns), ["column_name"]
    )


def skew_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how a log or cube transform changes the skewness and target correlation of strongly skewed measures."""
    return exploration.skew_transforms(_read_panel(spark, data_dir))


def correlated_pairs(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.6,
    columns: Sequence[str] = MEASURES,
) -> DataFrame:
    """Find highly correlated pairs of measures, where one of the two may be redundant."""
    return inference.correlated_pairs(
        _read_panel(spark, data_dir), columns, threshold
    ).select(
        col("x_column").alias("feature_1"),
        col("y_column").alias("feature_2"),
        "pair_count",
        bround("correlation", 3).alias("correlation"),
    )


def correlation_matrix(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.0,
    columns: Sequence[str] = MEASURES,
) -> DataFrame:
    """Pivot correlations into an upper-triangular matrix for a heatmap, with one column per measure after the first."""
    pairs_df = correlated_pairs(spark, data_dir, threshold, columns)
    return pivot_means(pairs_df, ["feature_1"], "feature_2", "correlation", columns[1:])


def trial_feature_correlations(
    spark: SparkSession, data_dir: str, threshold: float = 0.0, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Correlate the raw, log, cube and cluster-similarity features of the imputed train set for feature selection."""
    train_df = split_panel(_read_panel(spark, data_dir), seed).filter(is_train())
    candidates_df = exploration.with_candidate_features(train_df, seed)
    return inference.correlated_pairs(
        candidates_df,
        get_numeric_columns(candidates_df, without=[ROW_ID, "year"]),
        threshold,
    )


def trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear trends between life expectancy and the disease, immunisation and alcohol measures."""
    return inference.trend_lines(_read_panel(spark, data_dir), exploration.TREND_PAIRS)


def trend_bands(
    spark: SparkSession, data_dir: str, resamples: int = 1000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Regress each disease and immunisation measure on life expectancy, with a 95% bootstrap confidence band."""
    measures = [y for x, y in exploration.TREND_PAIRS if x == TARGET]
    return inference.trend_bands(
        _read_panel(spark, data_dir), TARGET, measures, resamples=resamples, seed=seed
    )


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise row count, alcohol use and its correlation with life expectancy per development status."""
    return exploration.status_summary(_read_panel(spark, data_dir))


def status_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean life expectancy by development status and year."""
    return exploration.status_year_means(_read_panel(spark, data_dir))


def status_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA on every measure, comparing developed and developing countries."""
    anova_df = inference.one_way_anova(
        _read_panel(spark, data_dir), "status", STATUSES, MEASURES
    )
    group_sizes = [
        col("sizes")[index].alias(f"n_{status.lower()}")
        for index, status in enumerate(STATUSES)
    ]
    return anova_df.select("column_name", *group_sizes, "f_statistic", "p_value")


def status_mean_interval(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute mean life expectancy per development status, with a 95% bootstrap confidence interval."""
    return inference.bootstrap_mean_interval(
        _read_panel(spark, data_dir), "status", TARGET, seed=seed
    )


def ols_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how the effects of alcohol, schooling and BMI differ in developed countries."""
    return exploration.status_interactions(_read_panel(spark, data_dir))


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Hold out a random 30% test set, stratified by development status."""
    split_df = split_panel(_read_panel(spark, data_dir).select(ROW_ID, "status"), seed)
    run = JobRun(spark, "stratified_split", output)
    subsets = {
        "all": split_df,
        "train": split_df.filter(is_train()),
        "test": split_df.filter(~is_train()),
    }
    shares_df = stack(
        profiling.shares(df, "status").withColumn("split", lit(name))
        for name, df in subsets.items()
    )
    run.report_table("status_shares", shares_df)
    return split_df


def knn_impute(
    spark: SparkSession,
    data_dir: str,
    slack: float = 0.0,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Impute nulls with the mean of the seven nearest neighbours, save the panel and return the imputed cells."""
    run = JobRun(spark, "knn_impute", output)
    panel_df = _read_panel(spark, data_dir)
    imputer = NeighborImputer(
        ROW_ID, [MEASURES_WITH_NULLS], slack=slack, seed=seed
    ).fit(panel_df)
    imputed_cells_df = checkpoint(imputer.imputed_cells(panel_df))
    imputed_df = run.write("filled", imputer.fill(panel_df, imputed_cells_df))
    run.report(
        "nulls_left",
        melt(imputed_df, [], MEASURES_WITH_NULLS).filter(col("value").isNull()).count(),
    )
    return imputed_cells_df


def knn_impute_approx(
    spark: SparkSession,
    data_dir: str,
    slack: float = APPROXIMATE_SLACK,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Impute nulls using approximate nearest neighbours, at a cost linear in the row count."""
    return knn_impute(spark, data_dir, slack, seed, output).drop("donor_count")


def cluster_similarity(
    spark: SparkSession,
    data_dir: str,
    weight: str | None = None,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Compute each row's similarity to three clusters of the thinness measures, with an optional weight column."""
    model, similarities_df = recipes.compute_thinness_similarities(
        _read_panel(spark, data_dir), weight, seed
    )
    model.save(JobRun(spark, "cluster_similarity", output).path("model"))
    return similarities_df


def column_blocks(
    spark: SparkSession,
    data_dir: str,
    blocks: Sequence[FeatureBlock] | None = None,
    remainders: Sequence[str] = REMAINDER_MODES,
    output: str | None = None,
) -> DataFrame:
    """Compute every row's features under each remainder mode, and save the fitted pipelines.

    The remainder mode controls how columns that are not assigned to a block are handled.
    """
    run = JobRun(spark, "column_blocks", output)
    input_df = _read_panel(spark, data_dir).drop("country", "year", TARGET)

    def build_features(remainder: str) -> DataFrame:
        model = fit_blocks(
            input_df, blocks or recipes.build_model_blocks(), remainder, carry=[ROW_ID]
        )
        model.save(run.path(remainder))
        labels = model.stages[-1].labels
        exploded_df = model.transform(input_df).select(
            ROW_ID, posexplode(point(list(labels))).alias("place", "value")
        )
        feature_name = lit(list(labels.values()))[col("place")].alias("feature")
        return exploded_df.select(
            lit(remainder).alias("remainder"), ROW_ID, feature_name, "place", "value"
        )

    return stack(
        run_concurrently(
            spark, [partial(build_features, remainder) for remainder in remainders]
        )
    )


def tree_features(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Save the unscaled features for tree models, along with the fitted pipeline."""
    return _save_features(
        recipes.build_tree_features(_read_panel(spark, data_dir), seed),
        JobRun(spark, "tree_features", output),
    )


def linear_features(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Save the skew-corrected, standardised features for linear models, along with the fitted pipeline."""
    return _save_features(
        recipes.build_linear_features(_read_panel(spark, data_dir), seed),
        JobRun(spark, "linear_features", output),
    )


def isolation_filter(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Flag the most anomalous 10% of rows with an isolation forest, and save the inliers."""
    run = JobRun(spark, "isolation_filter", output)
    features = recipes.build_tree_inputs(_read_panel(spark, data_dir), seed)
    forest = IsolationForest(ROW_ID, features.names, seed=seed).fit(features.rows)
    features.followed_by(forest).save(run.path("model"))
    scored_df = checkpoint(
        forest.transform(features.rows.select(ROW_ID, TARGET, *features.names))
    )
    run.write("kept", scored_df.filter(~col("is_outlier")).drop("is_outlier"))
    return scored_df.select(
        ROW_ID, "anomaly_score", lit(forest.threshold).alias("threshold"), "is_outlier"
    )


def lasso_search(
    spark: SparkSession,
    data_dir: str,
    alphas: Sequence[float] = tuple(FULL_GRIDS["lasso"]["alpha"]),
    folds: int = LINEAR_FOLDS,
    output: str | None = None,
) -> DataFrame:
    """Tune the lasso penalty by cross-validation and return one row per alpha and fold."""
    rows = [
        (
            candidate.learner.alpha,
            *score,
            candidate.mean,
            candidate.learner is result.best,
        )
        for result in _run_linear_search(
            spark, data_dir, "lasso", {"alpha": sorted(alphas)}, folds, output
        )
        for candidate in result.candidates
        for score in candidate.scores
    ]
    schema = "alpha double, fold int, fold_rows long, rmse double, mean_rmse double, is_best boolean"
    return create_literal_table(spark, rows, schema)


def elastic_net_search(
    spark: SparkSession,
    data_dir: str,
    grid: Grid = FULL_GRIDS["elastic_net"],
    folds: int = LINEAR_FOLDS,
    output: str | None = None,
) -> DataFrame:
    """Rank elastic-net ``alpha`` and ``l1_ratio`` combinations by cross-validated RMSE."""
    ranked = sorted(
        (
            candidate.mean,
            candidate.learner.alpha,
            candidate.learner.l1_ratio,
            candidate.deviation,
        )
        for result in _run_linear_search(
            spark, data_dir, "elastic_net", grid, folds, output
        )
        for candidate in result.candidates
    )
    rows = [
        (alpha, l1_ratio, mean, std, rank)
        for rank, (mean, alpha, l1_ratio, std) in enumerate(ranked, start=1)
    ]
    return create_literal_table(
        spark,
        rows,
        "alpha double, l1_ratio double, mean_rmse double, std_rmse double, place int",
    )


def lasso_weights(spark: SparkSession, data_dir: str, alpha: float = 0.01) -> DataFrame:
    """Return the lasso coefficients in ascending order, flagging features whose coefficient is zero."""
    features = recipes.build_linear_features(_read_panel(spark, data_dir), DEFAULT_SEED)
    model = regressor("lasso", features.names, DEFAULT_SEED, {"alpha": alpha}).fit(
        labelled(features.rows)
    )
    ranked = sorted(zip(model.weights[0], features.labels))
    rows = [
        (label, weight, weight == 0, rank)
        for rank, (weight, label) in enumerate(ranked, start=1)
    ]
    rows.append(("intercept", model.intercepts[0], False, None))
    return create_literal_table(
        spark, rows, "feature string, weight double, is_dropped boolean, place int"
    )


def forest_feature_selection(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Rank features by random forest importance, drop the low-importance ones and refit."""
    run = JobRun(spark, "feature_selection", output)
    features = recipes.build_tree_inputs(_read_panel(spark, data_dir), seed)
    labelled_df = checkpoint(
        labelled(features.rows).select(ROW_ID, TARGET, *features.names)
    )
    full_model = regressor("random_forest", features.names, seed).fit(labelled_df)
    importances = full_model.importances()
    selected_features = [
        name
        for name, importance in importances.items()
        if regressors.is_important(importance)
    ]
    reduced_model = (
        regressor("random_forest", selected_features, seed).fit(labelled_df)
        if selected_features
        else full_model
    )
    features.followed_by(reduced_model).save(run.path("model"))
    run.report("selected_features", selected_features)
    models = {"before": full_model, "after": reduced_model}
    run.report(
        "rmse",
        {
            phase: model.transform(labelled_df).agg(rmse(TARGET)).first()[0]
            for phase, model in models.items()
        },
    )

    ranked = sorted(
        zip(features.labels, importances.values()), key=lambda pair: (-pair[1], pair[0])
    )
    rows = [
        (label, importance, regressors.is_important(importance), rank)
        for rank, (label, importance) in enumerate(ranked, 1)
    ]
    return create_literal_table(
        spark, rows, "feature string, importance double, is_selected boolean, place int"
    )


def forest_regression(
    spark: SparkSession,
    data_dir: str,
    grid: Grid | None = None,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Predict life expectancy with a random forest."""
    return _train_and_predict(spark, data_dir, "random_forest", grid, seed, output)


def adaboost_regression(
    spark: SparkSession,
    data_dir: str,
    grid: Grid | None = None,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Predict life expectancy with AdaBoost."""
    return _train_and_predict(spark, data_dir, "adaboost", grid, seed, output)


def adaboost_trees(
    spark: SparkSession,
    data_dir: str,
    max_leaves: int = 10,
    min_split_rows: int = 15,
    grid: Grid | None = None,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Fit AdaBoost with small trees on all labelled rows and return the tree nodes.

    Pass ``SMALL_TREE_GRID`` as ``grid`` to also tune ``max_leaves`` and ``min_split_rows``.
    """
    run = JobRun(spark, "adaboost_trees", output)
    features = recipes.build_tree_inputs(_read_panel(spark, data_dir), seed)
    labelled_df = labelled(features.rows)
    if labelled_df.isEmpty():
        return create_literal_table(spark, [], _NODE_SCHEMA)
    params = {
        "max_leaves": max_leaves,
        "min_split_rows": min_split_rows,
        "resample": False,
    }
    model = _fit_regressor(labelled_df, features, "adaboost", params, grid, seed, run)
    run.report_table(
        "metrics", regression_metrics(model.transform(labelled_df), TARGET)
    )
    labels = dict(zip(features.names, features.labels))
    nodes = [node._replace(feature=labels.get(node.feature)) for node in model.nodes()]
    return create_literal_table(spark, nodes, _NODE_SCHEMA)


def gradient_boosting(
    spark: SparkSession,
    data_dir: str,
    grid: Grid | None = None,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Predict life expectancy with gradient-boosted trees and early stopping."""
    return _train_and_predict(spark, data_dir, "gradient_boosting", grid, seed, output)


def regularized_boosting(
    spark: SparkSession,
    data_dir: str,
    grid: Grid | None = None,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Predict life expectancy with boosted trees, regularised by leaf and split penalties."""
    return _train_and_predict(
        spark, data_dir, "regularized_boosting", grid, seed, output
    )


def regression_workflow(
    spark: SparkSession,
    data_dir: str,
    grids: Mapping[str, Grid] = DEFAULT_GRIDS,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Preprocess the raw panel, tune six regressors and compare them on the train and test sets.

    Pass ``FULL_GRIDS`` for a wider hyperparameter search.
    """
    return compare_regressors(
        _read_panel(spark, data_dir),
        grids,
        seed,
        JobRun(spark, "regression_workflow", output),
    )


def _read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_health")


def _save_features(features: Features, run: JobRun) -> DataFrame:
    """Save the fitted pipeline and features, and return the features with category indices instead of indicators."""
    features.model.save(run.path("recipe"))
    index_columns = [f"{name}_slot" for name in recipes.CATEGORICAL_COLUMNS]
    saved_df = run.write(
        "features",
        features.rows.select(ROW_ID, TARGET, *features.names, *index_columns),
    )
    return saved_df.drop(*features.indicators)


def _run_linear_search(
    spark: SparkSession,
    data_dir: str,
    name: str,
    grid: Grid,
    folds: int,
    output: str | None,
) -> list[SearchResult]:
    """Run a grid search and save its fold scores and refitted model.

    Return a list with the single result, or an empty list if there are too few rows.
    """
    run = JobRun(spark, f"{name}_search", output)
    features = recipes.build_linear_features(_read_panel(spark, data_dir), DEFAULT_SEED)
    results = regressors.tune(
        features.rows, features.names, {name: grid}, folds, DEFAULT_SEED
    )
    if results:
        run.write("fold_scores", score_table(spark, results))
        features.followed_by(results[name].model).save(run.path("model"))
    return list(results.values())


def _train_and_predict(
    spark: SparkSession,
    data_dir: str,
    name: str,
    grid: Grid | None,
    seed: int,
    output: str | None,
) -> DataFrame:
    run = JobRun(spark, name, output)
    features = recipes.build_tree_inputs(
        split_panel(_read_panel(spark, data_dir), seed),
        seed,
        is_train(),
        APPROXIMATE_SLACK,
    )
    model = _fit_regressor(
        labelled(features.rows.filter(is_train())), features, name, {}, grid, seed, run
    )
    predictions_df = run.write(
        "predictions",
        model.transform(features.rows).select(ROW_ID, "split", TARGET, "prediction"),
    )
    run.report_table("metrics", regression_metrics(predictions_df, TARGET, "split"))
    return predictions_df


def _fit_regressor(
    train: DataFrame,
    features: Features,
    name: str,
    params: Mapping,
    grid: Grid | None,
    seed: int,
    run: JobRun,
) -> Predictor:
    """Fit a regressor, save it and report its hyperparameters.

    If ``grid`` is given, search it and refit the best candidate. Values in ``grid`` override those in ``params``.
    """
    if grid:
        param_grid = {**{key: [value] for key, value in params.items()}, **grid}
        results = regressors.tune(
            train, features.names, {name: param_grid}, TREE_FOLDS, seed
        )
        run.write("fold_scores", score_table(run.spark, results))
        learner = results[name].best
        model = results[name].model
    else:
        learner = regressor(name, features.names, seed, params)
        model = learner.fit(train)
    features.followed_by(model).save(run.path("model"))
    run.report("setting", learner.settings() | {"trees_grown": model.tree_count()})
    return model
