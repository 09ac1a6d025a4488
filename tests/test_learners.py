"""Test the learners against single-machine reference implementations and optimality conditions."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, sin, when

from tabulark.ml import layout, passes
from tabulark.ml.boosting import AdaBoostClassifier, AdaBoostRegressor, GradientBoosting
from tabulark.ml.forests import RandomForest
from tabulark.ml.kernels import softmax
from tabulark.ml.learner import Trial, fit_trials
from tabulark.ml.linear import ElasticNet, LogisticRegression
from tabulark.ml.metrics import accuracy, r_squared
from tabulark.ml.tree_kernels import Tree, assign_leaves, sample_poisson
from tabulark.ml.trees import BINS, TreeMedian, quantile_bins
from tests.helpers import matrix_to_df, rows, to_pandas

# Use low-cardinality features so the bin edges cover every split the brute-force search can choose.
_RNG = np.random.default_rng(0)
POINTS = np.column_stack([_RNG.integers(0, 8, (1200, 3)), np.full(1200, 5)]).astype(
    float
)
TARGET = 3 * POINTS[:, 0] + POINTS[:, 1] * (POINTS[:, 2] > 3) + _RNG.normal(size=1200)
LABEL = np.digitize(TARGET, [9, 17]).astype(np.int32)
FOLD = (np.arange(1200) % 3).astype(np.int32)
FEATURES = ["x0", "x1", "x2", "x3"]


@pytest.fixture(scope="module")
def df(spark):
    return matrix_to_df(spark, POINTS, y=TARGET, label=LABEL, fold=FOLD)[0]


def make_regressor(kind, **params):
    return kind(FEATURES, "y", "id", **params)


def make_classifier(kind, **params):
    return kind(FEATURES, "label", "id", classes=3, **params)


def best_first_leaves(
    row_stats, score, allowed, max_depth, max_leaves=99, min_gain=1e-7
):
    """Grow a tree best-first by exhaustive split search and return the row mask of each leaf."""
    leaves = [(np.ones(len(POINTS), dtype=bool), 0)]
    while len(leaves) < max_leaves:
        best_split = (min_gain, None)
        for index, (mask, depth) in enumerate(leaves):
            for feature, threshold in np.ndindex(3, 7) if depth < max_depth else ():
                child_masks = [
                    mask & (POINTS[:, feature] <= threshold),
                    mask & (POINTS[:, feature] > threshold),
                ]
                sums = [row_stats[child_mask].sum(axis=0) for child_mask in child_masks]
                if (
                    all(map(allowed, sums))
                    and (gain := sum(map(score, sums)) - score(sum(sums)))
                    > best_split[0]
                ):
                    best_split = (
                        gain,
                        index,
                        [(child_mask, depth + 1) for child_mask in child_masks],
                    )
        if best_split[1] is None:
            break
        leaves[best_split[1] : best_split[1] + 1] = best_split[2]
    return [mask for mask, _ in leaves]


def newton_step(gradient, hessian, learner):
    def soft_threshold(total):
        return np.sign(total) * max(abs(total) - learner.alpha, 0)

    step = np.zeros(len(POINTS))
    for leaf in best_first_leaves(
        np.column_stack([gradient, hessian]),
        score=lambda sums: soft_threshold(sums[0]) ** 2 / (sums[1] + learner.lambda_),
        allowed=lambda sums: sums[1] >= learner.min_leaf_weight,
        max_depth=learner.max_depth,
        max_leaves=learner.max_leaves or 99,
        min_gain=learner.gamma,
    ):
        step[leaf] = -soft_threshold(gradient[leaf].sum()) / (
            hessian[leaf].sum() + learner.lambda_
        )
    return learner.learning_rate * step


@pytest.mark.parametrize(
    "setting",
    [
        {"min_leaf_weight": 100},
        {"max_depth": 4, "max_leaves": 6, "lambda_": 5.0},
        {"gamma": 400.0, "alpha": 20.0},
    ],
)
def test_gradient_boosted_regression_matches_brute_force(df, setting):
    learner = make_regressor(GradientBoosting, rounds=15, learning_rate=0.3, **setting)
    expected = np.full(len(POINTS), TARGET.mean())
    for _ in range(15):
        expected += newton_step(expected - TARGET, np.ones(len(POINTS)), learner)
    np.testing.assert_allclose(
        to_pandas(learner.fit(df).transform(df), "id").prediction, expected, atol=1e-8
    )


def test_gradient_boosted_classification_matches_brute_force(df):
    learner = make_classifier(
        GradientBoosting,
        rounds=8,
        learning_rate=0.3,
        max_depth=2,
        alpha=0.1,
        lambda_=1.0,
    )
    scores = np.tile(np.log(np.bincount(LABEL) / len(LABEL)), (len(LABEL), 1))
    for _ in range(8):
        probabilities = softmax(scores, axis=1).T
        scores += np.transpose(
            [
                newton_step(p - (LABEL == k), p * (1 - p), learner)
                for k, p in enumerate(probabilities)
            ]
        )
    actual = to_pandas(learner.fit(df).transform(df), "id")
    np.testing.assert_allclose(
        np.stack(actual.probability), softmax(scores, axis=1), atol=1e-8
    )
    assert (actual.prediction == scores.argmax(axis=1)).all()


def test_samme_matches_brute_force(df):
    weights = np.ones(len(LABEL))
    class_scores = np.zeros((len(LABEL), 3))
    for _ in range(30):
        weights_by_class = np.eye(3)[LABEL] * weights[:, None]
        predictions = np.zeros_like(LABEL)
        for leaf in best_first_leaves(
            weights_by_class, lambda sums: sums @ sums / sums.sum(), np.any, max_depth=2
        ):
            predictions[leaf] = weights_by_class[leaf].sum(axis=0).argmax()
        error = np.average(predictions != LABEL, weights=weights)
        tree_weight = 0.2 * (math.log((1 - error) / error) + math.log(2))
        class_scores += tree_weight * np.eye(3)[predictions]
        weights *= np.exp(tree_weight * (predictions != LABEL))
    model = make_classifier(
        AdaBoostClassifier, rounds=30, learning_rate=0.2, max_depth=2
    ).fit(df)
    actual = np.stack(to_pandas(model.transform(df), "id").probability)
    np.testing.assert_allclose(
        actual, softmax(0.75 * class_scores / class_scores[0].sum(), axis=1), atol=1e-8
    )


def test_adaboost_stops_after_perfect_fit(df):
    separable_df = df.withColumns(
        {"label": (df.x0 > 3).cast("int"), "y": (df.x0 > 3).cast("double")}
    )
    for learner in (
        make_classifier(AdaBoostClassifier),
        make_regressor(AdaBoostRegressor),
    ):
        model = learner.fit(separable_df)
        assert model.tree_count() == 1
        assert (
            model.transform(separable_df).agg(accuracy(learner.label)).first()[0] == 1
        )


@pytest.mark.parametrize(("loss", "power"), [("linear", 1), ("square", 2)])
def test_adaboost_regression_sample_and_tree_weights_match_adaboost_r2(df, loss, power):
    model = make_regressor(
        AdaBoostRegressor,
        rounds=20,
        learning_rate=0.5,
        loss=loss,
        max_depth=4,
        min_leaf_rows=10,
    ).fit(df)
    weights = np.ones(len(TARGET))
    for tree, tree_weight in zip(model.trees, model.votes, strict=True):
        errors = np.abs(
            TreeMedian(FEATURES, 0, [tree], [1.0]).scores(POINTS)[:, 0] - TARGET
        )
        losses = (errors / errors.max()) ** power
        beta = np.average(losses, weights=weights) / (
            1 - np.average(losses, weights=weights)
        )
        assert tree_weight == pytest.approx(-0.5 * math.log(beta))
        weights *= beta ** (0.5 * (1 - losses))
    assert model.tree_count() == 20
    assert model.transform(df).agg(r_squared("y")).first()[0] > 0.95


def test_weighted_median_uses_tree_weights():
    constant_trees = [Tree([], [value]) for value in (9.0, 1.0, 5.0)]
    medians = [
        TreeMedian(["x"], 0, constant_trees, tree_weights)
        .scores(np.zeros((1, 1)))
        .item()
        for tree_weights in ([1, 1, 1], [3, 1, 1])
    ]
    assert medians == [5.0, 9.0]


def test_boosting_stops_early_when_validation_loss_plateaus(df):
    noise_df = df.withColumn("y", sin(col("id") * col("id")))
    assert (
        5
        <= make_regressor(GradientBoosting, rounds=200, learning_rate=0.5, patience=5)
        .fit(noise_df)
        .tree_count()
        < 20
    )


def test_training_recovers_from_cache_eviction(spark, df, monkeypatch):
    learner = make_regressor(GradientBoosting, rounds=12, max_depth=2, subsample=0.5)
    expected = learner.fit(df).scores(POINTS)
    cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    original_measure = passes._TrainingData.measure

    def measure_and_evict(self, fits):
        sums = original_measure(self, fits)
        block_manager_master = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().master()
        )
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            block_manager_master.removeRdd(rdd_id, True)
        return sums

    monkeypatch.setattr(passes._TrainingData, "measure", measure_and_evict)
    monkeypatch.setattr(passes, "_MAX_PENDING_UPDATES", 0)
    monkeypatch.setattr(passes, "_MERGE_FAN_IN", 1.5)
    np.testing.assert_allclose(learner.fit(df.repartition(5)).scores(POINTS), expected)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached_before


@pytest.mark.parametrize(
    ("alpha", "ratio"), [(0.001, 1.0), (2.0, 1.0), (1.0, 0.3), (100.0, 1.0)]
)
def test_elastic_net_satisfies_kkt_conditions(df, alpha, ratio):
    model = make_regressor(ElasticNet, alpha=alpha, l1_ratio=ratio).fit(df)
    weights = np.array(model.weights[0])
    residuals = TARGET - to_pandas(model.transform(df), "id").prediction
    neg_gradient = POINTS.T @ residuals / len(POINTS) - alpha * (1 - ratio) * weights
    assert abs(residuals.mean()) < 1e-9
    np.testing.assert_allclose(
        neg_gradient[weights != 0],
        alpha * ratio * np.sign(weights[weights != 0]),
        atol=1e-6,
    )
    assert (np.abs(neg_gradient[weights == 0]) <= alpha * ratio).all() and weights[
        3
    ] == 0


@pytest.mark.parametrize("cut", [1, 3, 5])
def test_elastic_net_zeroes_second_collinear_indicator_despite_rounding_error(df, cut):
    indicators_df = df.withColumns(
        {"x2": (df.x2 > cut).cast("int"), "x3": (df.x2 <= cut).cast("int")}
    )
    *_, first_weight, second_weight = (
        make_regressor(ElasticNet, alpha=0.01).fit(indicators_df).weights[0]
    )
    assert first_weight > 0 and second_weight == 0


@pytest.mark.parametrize("c", [0.001, 100.0])
def test_logistic_regression_converges_to_zero_gradient(df, c):
    model = make_classifier(LogisticRegression, c=c).fit(df)
    residuals = (
        np.stack(to_pandas(model.transform(df), "id").probability) - np.eye(3)[LABEL]
    )
    assert np.abs(
        residuals.T @ POINTS + np.array(model.weights) / c
    ).max() < 1e-4 * len(POINTS)
    assert (
        np.abs(residuals.mean(axis=0)).max() < 1e-5
        and abs(sum(model.intercepts)) < 1e-6
    )


SMALL_CLASSIFIERS = [
    make_classifier(LogisticRegression),
    make_classifier(RandomForest, trees=10),
    make_classifier(AdaBoostClassifier, rounds=5, max_depth=2),
    make_classifier(GradientBoosting, rounds=5, patience=3),
]


@pytest.mark.parametrize(
    "learner", SMALL_CLASSIFIERS, ids=lambda learner: type(learner).__name__
)
def test_reloaded_classifier_assigns_zero_probability_to_unseen_class(
    df, learner, tmp_path
):
    model = PipelineModel([learner.fit(df.where("label != 2"))])
    model.save(str(tmp_path / "model"))
    probabilities = np.stack(
        to_pandas(
            PipelineModel.load(str(tmp_path / "model")).transform(df), "id"
        ).probability
    )
    np.testing.assert_array_equal(
        probabilities, np.stack(to_pandas(model.transform(df), "id").probability)
    )
    np.testing.assert_allclose(probabilities[:, :2].sum(axis=1), 1)
    assert (probabilities[:, 2] == 0).all()


def test_held_out_fold_does_not_leak_into_training(df):
    is_held_out = col("fold") == 1
    corrupted_df = df.withColumns(
        {name: when(is_held_out, 0).otherwise(col(name)) for name in ("x0", "label")}
    )
    trials = [Trial(learner, fold) for learner in SMALL_CLASSIFIERS for fold in (0, 1)]
    for trial, clean_model, corrupted_model in zip(
        trials, fit_trials(df, trials), fit_trials(corrupted_df, trials)
    ):
        assert (
            rows(clean_model.transform(df)) == rows(corrupted_model.transform(df))
        ) == (trial.held_out == 1)


def test_bin_edges_match_exact_quantiles_of_training_rows(spark):
    rng = np.random.default_rng(1)
    points = np.column_stack(
        [rng.lognormal(size=45_000), rng.poisson(3, 45_000), np.ones(45_000)]
    )
    folds = (np.arange(45_000) % 3).astype(np.int32)
    large_df, feature_cols = matrix_to_df(spark, points, fold=folds)
    for fold, bins in quantile_bins(
        large_df, GradientBoosting(feature_cols, "y", "id"), [-1, 1]
    ).items():
        for edges, values in zip(bins.edges, points[folds != fold].T, strict=True):
            np.testing.assert_allclose(
                edges,
                np.unique(np.quantile(values, np.arange(1, BINS) / BINS)),
                rtol=1e-12,
            )


@pytest.mark.parametrize(
    ("kind", "setting"),
    [(GradientBoosting, {"subsample": 0.5}), (AdaBoostRegressor, {})],
)
def test_random_sampling_is_independent_of_partition_count(
    df, monkeypatch, kind, setting
):
    learner = make_regressor(kind, rounds=3, max_depth=2, **setting)
    baseline_model = learner.fit(df)
    monkeypatch.setattr(layout, "_MIN_TASK_ROWS", 10)
    np.testing.assert_allclose(
        learner.fit(df).scores(POINTS), baseline_model.scores(POINTS)
    )


@pytest.mark.parametrize("kind", [GradientBoosting, AdaBoostRegressor])
def test_model_with_fewer_rounds_is_derived_by_truncating_longest_fit(df, kind):
    short_learner, long_learner = (
        make_regressor(kind, rounds=rounds, max_depth=2) for rounds in (2, 4)
    )
    assert (
        long_learner.extends(short_learner)
        and not short_learner.extends(long_learner)
        and not make_regressor(kind, rounds=4).extends(short_learner)
    )
    truncated_model, _ = fit_trials(df, [Trial(short_learner), Trial(long_learner)])
    np.testing.assert_allclose(
        truncated_model.scores(POINTS), short_learner.fit(df).scores(POINTS)
    )


@pytest.mark.parametrize("mean", [0.01, 1, 30, 5000])
def test_resampling_counts_are_poisson(mean):
    counts = sample_poisson(
        np.full(200_000, float(mean)), np.random.default_rng(0).random(200_000)
    )
    assert (counts.mean(), counts.var()) == pytest.approx((mean, mean), rel=0.06)


def test_level_wise_leaf_assignment_matches_applying_splits_sequentially():
    rng = np.random.default_rng(2)
    splits = [(rng.integers(n + 1), rng.integers(4), rng.random()) for n in range(60)]
    columns = rng.random((4, 500))
    expected_leaves = np.zeros(500, int)
    for new_leaf, (leaf, feature, threshold) in enumerate(splits, start=1):
        expected_leaves[(expected_leaves == leaf) & (columns[feature] > threshold)] = (
            new_leaf
        )
    assert assign_leaves(splits, columns).tolist() == expected_leaves.tolist()


def test_nodes_below_min_split_rows_are_not_split(df):
    nodes = list(
        make_regressor(
            AdaBoostRegressor, rounds=1, max_depth=6, min_split_rows=300, resample=False
        )
        .fit(df)
        .nodes()
    )
    assert len(nodes) > 5 and all(
        (node.row_count >= 300) == (node.feature is not None) for node in nodes
    )


def test_solver_logs_non_convergence_at_iteration_limit(df, caplog):
    make_regressor(ElasticNet, alpha=0.01, max_sweeps=1).fit(df)
    make_classifier(LogisticRegression, max_passes=2).fit(df)
    assert caplog.text.count("has not converged") == 2
