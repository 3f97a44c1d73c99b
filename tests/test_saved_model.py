import pytest

from netsift.plans import saved_model as S
from tests.compare import assert_same, duck

CASES = [
    (S.anomaly_scores_job, S.ANOMALY_SCORES_SQL),
    (S.cluster_assign_job, S.CLUSTER_ASSIGN_SQL),
    (S.squared_distance_job, S.SQUARED_DISTANCE_SQL),
    (S.anomaly_threshold_job, S.ANOMALY_THRESHOLD_SQL),
    (S.detect_with_saved_model_job, S.DETECT_WITH_SAVED_MODEL_SQL),
    (S.first_anomaly_job, S.FIRST_ANOMALY_SQL),
    (S.flag_over_model_threshold_job, S.FLAG_OVER_MODEL_THRESHOLD_SQL),
    (S.anomalies_by_family_job, S.ANOMALIES_BY_FAMILY_SQL),
    (S.anomaly_rate_by_service_job, S.ANOMALY_RATE_BY_SERVICE_SQL),
    (S.top_anomalies_per_sensor_job, S.TOP_ANOMALIES_PER_SENSOR_SQL),
    (S.top_anomalous_sources_job, S.TOP_ANOMALOUS_SOURCES_SQL),
    (S.cluster_label_counts_job, S.CLUSTER_LABEL_COUNTS_SQL),
    (S.cluster_entropy_job, S.CLUSTER_ENTROPY_SQL),
    (S.cluster_purity_job, S.CLUSTER_PURITY_SQL),
    (S.cluster_cost_job, S.CLUSTER_COST_SQL),
    (S.weighted_entropy_job, S.WEIGHTED_ENTROPY_SQL),
    (S.detector_precision_recall_job, S.DETECTOR_PRECISION_RECALL_SQL),
    (S.cluster_centroids_job, S.CLUSTER_CENTROIDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_saved_model_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)
