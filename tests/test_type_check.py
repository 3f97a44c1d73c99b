"""Types of captured columns before a load."""

import pytest

from netsift.plans.type_check import CAPTURE_TYPE_CHECK_SQL, capture_type_check_job
from tests.compare import assert_same, duck


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd"])
def test_types_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(capture_type_check_job(spark, folder), duck(folder), CAPTURE_TYPE_CHECK_SQL)
