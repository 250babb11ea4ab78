"""The SQL functions return what the DataFrame jobs return."""

from firnline.plans import slopes, sql_functions
from firnline.plans.inputs import SlopeInputs
from tests.conftest import assert_same_rows, data_dir

BASE = data_dir("sf0.01")


def _rows(df):
    return sorted(map(tuple, df.select("persona_guid", "rank", "pid").collect()))


def test_table_functions_equal_the_centroid_recommender(spark):
    visits = sql_functions.register_recommend(spark, SlopeInputs(spark, BASE))
    call = f"SELECT * FROM recommend_users(TABLE({visits}) PARTITION BY persona_guid"
    assert _rows(sql_functions.recommend_sql_function(spark, BASE)) == _rows(slopes.recommend_centroid(spark, BASE))
    expected = _rows(slopes.recommend_centroid_regional(spark, BASE, exclude="none", n=5))
    got = _rows(spark.sql(f"{call}, num_recommendations => 5, usual_region => true, not_skied_only => false)"))
    assert got == expected
    user = expected[0][0]
    one = spark.sql(f"SELECT * FROM recommend('{user}', usual_region => true, not_skied_only => false, num_recommendations => 5)")
    assert sorted(map(tuple, one.collect())) == [r[1:] for r in expected if r[0] == user]
    assert spark.sql("SELECT * FROM recommend('nobody')").count() == 0


def test_no_join_of_all_users_with_all_slopes(spark):
    plan = sql_functions.recommend_sql_function(spark, BASE)._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_feature_function_equals_the_feature_job(spark):
    assert_same_rows(sql_functions.feature_sql_function(spark, BASE).collect(), slopes.item_features_v2(spark, BASE).collect())
