import pytest
from helpers import users_df

from sessionlens.operators.segments import filter_equal

USERS = [(1, 30, "teacher", "Aldom", "male"), (2, 30, "Teacher", "Aldom ", "female"), (3, None, None, None, None),
         (4, 3, "", "aldom", "male")]


@pytest.mark.parametrize("field, value, kept", [
    ("professional", "teacher", [1]), ("professional", "", [4]), ("city", "Aldom", [1]), ("sex", "male", [1, 4]),
    ("age", 30, [1, 2]), ("age", "30", [1, 2]), ("age", "thirty", []), ("city", "Nowhere", []),
    ("city", None, [1, 2, 3, 4])])
def test_whole_values_are_compared_exactly(spark, field, value, kept):
    assert sorted(r["user_id"] for r in filter_equal(users_df(spark, USERS), field, value).collect()) == kept


def test_other_fields_are_refused(spark):
    with pytest.raises(ValueError):
        filter_equal(users_df(spark, USERS), "name", "x")
