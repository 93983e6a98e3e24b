"""Physical plans keep the properties the jobs rely on at scale."""

import os

import pytest

from recflow.plans import reports, serving, training
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("job", [
    reports.clean_interactions, reports.watch_counts, reports.user_history, reports.trending_items,
    reports.top_titles, reports.engagement_by_movie, reports.event_quality, reports.interaction_summary,
    reports.catalog_audit, reports.title_lookup, reports.rating_matrix, training.split_counts,
    training.score_pairs, training.evaluate_rmse, serving.known_users,
])
def test_no_row_at_a_time_python(spark, d, job):
    plan = _plan(job(spark, d))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_topic_filter_and_columns_reach_the_scan(spark, d):
    plan = _plan(reports.clean_interactions(spark, d))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,movie-stream)]" in plan
    assert "ReadSchema: struct<topic:string,value:binary>" in plan


def test_per_user_top_n_is_cut_before_the_shuffle(spark, d):
    plan = _plan(reports.user_history(spark, d))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_payload_is_parsed_once(spark, d):
    plan = _plan(reports.clean_interactions(spark, d))
    assert plan.count("from_json(") == 1


def test_factor_scoring_runs_in_arrow_batches(spark, d):
    plan = _plan(serving.recommend_items(spark, d))
    assert "MapInPandas" in plan and not any(node in plan for node in PYTHON_NODES)


def test_failed_model_save_raises(spark, tmp_path):
    from recflow.operators import factor_model as fm
    uf = spark.createDataFrame([(1, [0.5] * 10)], "id bigint, features array<float>")
    blocker = tmp_path / "not-a-folder"
    blocker.write_text("a file where the model folder should go")
    model = fm.model_from_factors(uf, uf, str(tmp_path / "model"))
    with pytest.raises(Exception):
        fm.save(model, str(blocker / "model"))
