import random

from nightload.operators.dedup import keep_first, with_later_copies


def test_keep_first_matches_plain_python(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice([None, *range(30)]), f"f{rnd.randint(0, 3)}", i, rnd.random()) for i in range(2000)]
    df = spark.createDataFrame(rows, "k bigint, file string, line bigint, v double")
    want, copies = {}, {}
    for k, f, line, v in rows:
        if k is None:
            continue
        copies[k] = copies.get(k, 0) + 1
        if k not in want or (f, line) < want[k][:2]:
            want[k] = (f, line, v)
    for frame in (df, df.repartition(13, "line")):
        plain = {r["k"]: (r["file"], r["line"], r["v"]) for r in
                 keep_first(frame, "k", ["file", "line"], ["v"], copies=None).collect()}
        counted = {r["k"]: (r["file"], r["line"], r["v"], r["copies"]) for r in
                   keep_first(frame, "k", ["file", "line"], ["v"]).collect()}
        assert plain == want
        assert counted == {k: (*v, copies[k]) for k, v in want.items()}


def test_copies_of_a_frequent_key_are_told_apart_before_the_shuffle(spark):
    rows = [(1 if i % 3 else i, f"f{i % 4}", i, str(i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k bigint, file string, line bigint, v string").repartition(5, "line")
    marked = with_later_copies(df, ["k"], ["file", "line"], frequent=1000).collect()
    assert sum(r["_later"] for r in marked) == 2000 - 1 and {r["_rows"] for r in marked if r["k"] == 1} == {2000}
    for copies in (None, "copies"):
        every = [keep_first(df, "k", ["file", "line"], ["v"], copies, frequent).collect() for frequent in (1000, 10**6)]
        assert sorted(every[0]) == sorted(every[1]) and len(every[0]) == 1001
        assert next(r["v"] for r in every[0] if r["k"] == 1) == "4"


def test_nothing_is_sorted_before_the_shuffle(spark):
    df = spark.createDataFrame([(1, 1, "a")], "k bigint, line bigint, v string")
    for copies in (None, "copies"):
        plan = keep_first(df, "k", ["line"], ["v"], copies)._jdf.queryExecution().sparkPlan().toString()
        before = plan[plan.index("REPARTITION_BY_COL"):].split("BroadcastHashJoin")[0] if "REPARTITION_BY_COL" in plan else plan
        assert "Sort" not in before and "WindowGroupLimit" not in before
