import datetime as dt

import pytest
from helpers import tasks_df

from sessionlens.operators.tasks import TaskError, decode_task_params, load_task, validate_tasks

# Made-up task parameters covering the accepted and rejected forms.
TASKS = [
    (1, '{"startDate": ["2026-03-01"], "endDate": ["2026-03-31"]}'),
    (2, "{'startDate': ['2026-03-02'], 'endDate': ['2026-03-20'], 'sex': ['female']}"),
    (3, '{"startDate": ["2026-03-01"], "endDate": ["2026-03-31"], "startAge": [20], "endAge": [35], '
        '"categoryIds": ["0,12"]}'),
    (4, '{"startDate": ["2026-03-01"], "endDate": ["2026-03-31"], "cities": [], "professionals": [""], '
        '"keywords": [null, "x"], "other": 5}'),
    (5, '{"startDate": ["2026-03-01"], "endDate": ["2026-03-31"], "cities": ["Anbo", "Anmi"], '
        '"sex": ["male,female"], "keywords": [" a,b ,,c"]}'),
    (6, '{"startDate": ["2026-03-01"], "endDate": ["2026-03-31"]'),
    (7, '{"startDate": "2026-03-01", "endDate": ["2026-03-31"]}'),
    (8, '{"endDate": ["2026-03-31"], "sex": ["male"]}'),
    (9, '{"startDate": ["2026-03-01"], "endDate": ["2026-03-31"], "startAge": ["ten"], "endAge": ["40"]}'),
    (10, '{"startDate": ["2026-3-5"], "endDate": ["2026-03-31"]}'),
    (11, ""),
    (12, None),
    (13, '{"startDate": ["2026-03-01"], "endDate": ["2026-03-31"], "categoryIds": ["1,x"]}'),
    (14, "[1, 2]"),
    (15, '{"startDate": ["2026-02-30"], "endDate": ["2026-03-31"]}'),
    (16, '{"startDate": ["2026-03-20"], "endDate": ["2026-03-10"]}'),
    (17, '{"startDate": [""], "endDate": ["2026-03-31"]}'),
    (18, '{"startDate": "[\\"2026-03-01\\"]", "endDate": ["2026-03-31"]}'),
    (19, '{"startDate": ["2026-03-01"], "endDate": ["2026-03-31"]} junk }'),
    (20, '{"startDate": ["2026-03-01"], "endDate": ["2026-03-31"]}{"sex": ["male"]}'),
    (21, '{"startDate": ["2026-03-01"], "endDate": ["2026-03-31"]}, {"sex": ["male"]}'),
    (22, '{"startDate": ["2026-03-01\\n"], "endDate": ["2026-03-31"]}'),
]


@pytest.fixture(scope="module")
def decoded(spark):
    return {r["task_id"]: r for r in decode_task_params(tasks_df(spark, TASKS)).collect()}


def test_valid_tasks(decoded):
    assert {k for k, r in decoded.items() if r["valid"]} == {1, 2, 3, 4, 5, 16}


def test_single_quotes_and_bare_numbers(decoded):
    assert decoded[2]["sexes"] == ["female"] and decoded[2]["start_date"] == dt.date(2026, 3, 2)
    assert (decoded[3]["start_age"], decoded[3]["end_age"]) == (20, 35)
    assert decoded[3]["category_ids"] == [0, 12]


def test_absent_parameters(decoded):
    r = decoded[4]
    assert r["cities"] is None and r["professionals"] is None and r["keywords"] is None
    assert decoded[1]["start_age"] is None and decoded[1]["category_ids"] is None


def test_only_element_zero_and_exact_items(decoded):
    r = decoded[5]
    assert r["cities"] == ["Anbo"]
    assert r["sexes"] == ["male", "female"]
    assert r["keywords"] == [" a", "b ", "c"]


def test_invalid_rows_are_all_null(decoded):
    r = decoded[9]
    assert r["valid"] is False and r["start_date"] is None and r["end_date"] is None


def test_reasons(spark):
    reasons = {r["task_id"]: r["reason"] for r in validate_tasks(tasks_df(spark, TASKS)).collect()}
    assert reasons == {6: "malformed_json", 7: "not_array", 8: "missing_date", 9: "bad_age", 10: "bad_date",
                       11: "malformed_json", 12: "malformed_json", 13: "bad_category", 14: "malformed_json",
                       15: "bad_date", 17: "missing_date", 18: "not_array", 19: "malformed_json",
                       20: "malformed_json", 21: "malformed_json", 22: "bad_date"}


def test_load_task_errors(spark):
    tasks = tasks_df(spark, TASKS)
    assert load_task(tasks, 3).params.category_ids == [0, 12]
    with pytest.raises(TaskError, match="unknown"):
        load_task(tasks, 999)
    with pytest.raises(TaskError, match="invalid"):
        load_task(tasks, 9)
    with pytest.raises(TaskError):
        load_task(tasks, None)
