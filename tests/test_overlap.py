"""Sessions that several tasks select, on a made-up log."""

from helpers import act, actions_df, tasks_df, users_df

from sessionlens.plans.overlap import segment_overlap


def test_sessions_cut_differently_are_still_common(spark):
    def task(first, last, sex="male,female"):
        return f'{{"startDate":["2026-03-{first}"],"endDate":["2026-03-{last}"],"sex":["{sex}"]}}'

    # Session a spans both days; b and c have one each. User 2 has two profiles.
    actions = actions_df(spark, [act("a", 1, "2026-03-01 23:59:00"), act("a", 1, "2026-03-02 0:01:00"),
                                 act("b", 2, "2026-03-01 9:00:00"), act("c", 2, "2026-03-02 9:00:00")])
    users = users_df(spark, [(1, 30, "nurse", "Anmu", "male"), (2, 40, "cook", "Anmu", "female"), (2, 41, "cook", "Anmu", "female")])
    tasks = tasks_df(spark, [(4, task("01", "01")), (2, task("02", "02")), (3, task("01", "02")), (5, task("01", "02")),
                             (6, task("01", "02", "none")), (7, "broken")])
    result = sorted(tuple(r) for r in segment_overlap(actions, users, tasks).collect())
    assert result == [(2, 3, 2, 3, 2, 2 / 3), (2, 4, 2, 2, 1, 1 / 3), (2, 5, 2, 3, 2, 2 / 3),
                      (3, 4, 3, 2, 2, 2 / 3), (3, 5, 3, 3, 3, 1.0), (4, 5, 2, 3, 2, 2 / 3)]
