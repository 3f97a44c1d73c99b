"""Attack signatures over symbolic features."""

import pytest

from netsift.operators.signatures import SYMBOLIC, attack_signatures
from netsift.plans.signatures import ATTACK_SIGNATURES_SQL, attack_signatures_job
from tests.compare import assert_same, duck

COLUMNS = "label string, protocol_type string, service string, flag string, " + ", ".join(f"{c} int" for c in SYMBOLIC[3:])


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd"])
def test_signatures_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    found = attack_signatures_job(spark, folder)
    assert_same(found, duck(folder), ATTACK_SIGNATURES_SQL)
    assert found.count() > 0


def test_only_the_shortest_rules_stay(spark):
    row = lambda label, service, flag, land=None: (label, "tcp", service, flag, land, None, None, None)
    rows = ([row("flood", "http", "S0")] * 19 + [row("normal", "http", "S0")] + [row("flood", "smtp", "S1", 1)]
            + [row("normal", "http", "SF")] * 30 + [row("normal", "smtp", "S1")] * 2 + [row(None, "http", "S0")] * 50)
    found = attack_signatures(spark.createDataFrame(rows, COLUMNS))
    assert sorted(map(tuple, found.collect())) == [("flag=S0", "flood", 20, 19, 0.95), ("land=1", "flood", 1, 1, 1.0)]
    assert attack_signatures(spark.createDataFrame([], COLUMNS)).count() == 0
