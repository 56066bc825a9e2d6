import numpy as np
import pytest

from tessera.operators.ml import balanced_folds, roc_auc, roc_curve
from tessera.plans import credit as C
from tests.oracle import assert_same


def test_feature_table_matches_sql(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_same(C.credit_feature_table(spark, d), d, C.CREDIT_FEATURE_TABLE_SQL, ["applicant_id"])


def test_rating_model_saves_and_reloads(spark, sf001, scratch):
    out = C.credit_rating_training(spark, sf001, model_dir=f"{scratch}/m").toPandas()
    assert len(out) > 0 and out.predicted_rating.notna().all()
    from pyspark.ml import PipelineModel
    model, test = C.train_rating_model(spark, sf001)
    again = PipelineModel.load(f"{scratch}/m").transform(test).select("applicant_id", "predicted_rating").toPandas()
    merged = out.merge(again, on="applicant_id")
    assert np.allclose(merged.predicted_rating_x, merged.predicted_rating_y)
    m = C.credit_rating_metrics(spark, sf001).first()
    assert m.rmse == pytest.approx(np.sqrt(m.mse)) and m.r2 < 1


def test_cascade_bands_follow_rating(spark, sf001):
    df = C.credit_limit_scoring(spark, sf001).toPandas()
    expect = np.where(df.predicted_rating < 240, "reject", np.where(df.predicted_rating < 299, "review", "accept"))
    assert (df.band == expect).all() and df.predicted_limit.notna().all()


def test_cross_validation_folds(spark, sf001):
    cv = C.credit_cross_validation(spark, sf001).toPandas().set_index("fold")
    folds = cv.loc[[1, 2, 3, 4, 5]]
    assert folds.n.max() - folds.n.min() <= 1
    assert cv.loc[0, "rmse"] == pytest.approx(folds.rmse.mean())
    assert cv.loc[0, "spread"] == pytest.approx(2 * folds.rmse.std(ddof=1))


def test_importance_sums_to_one(spark, sf001):
    imp = C.feature_importance(spark, sf001).toPandas()
    assert list(imp.feature) == C.FEATURE_NAMES and imp.importance.min() >= 0
    assert imp.importance.sum() == pytest.approx(1.0)


def test_other_models_run(spark, sf001):
    e = C.ensemble_regression(spark, sf001).toPandas()
    assert len(e) > 0 and e.pred_voting.notna().all() and e.pred_bagging.notna().all()
    b = C.balance_quartile_classifier(spark, sf001).toPandas()
    assert set(b.predicted) <= {0, 1, 2, 3}
    rep = C.balance_class_report(spark, sf001).first()
    assert 0 <= rep.micro_precision <= 1
    assert C.balance_class_confusion(spark, sf001).agg({"n": "sum"}).first()[0] == len(b)
    k = C.kernel_regression(spark, sf001).toPandas()
    assert len(k) > 0 and k.predicted.notna().all()


def test_balanced_folds_and_auc(spark):
    # Made-up scores and labels for the test.
    rows = [(i, int(i % 3 == 0), float((i * 37) % 101) / 100) for i in range(1000)]
    df = spark.createDataFrame(rows, "id long, y int, s double")
    f = balanced_folds(df, 7, 1, "id").groupBy("fold").count().toPandas()
    assert f["count"].max() - f["count"].min() <= 1 and f["count"].sum() == 1000
    auc = roc_auc(roc_curve(df, "y", "s")).first().auc
    pos = [s for _, y, s in rows if y == 1]
    neg = [s for _, y, s in rows if y == 0]
    brute = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert auc == pytest.approx(brute, rel=1e-12)
