import math

import pytest
from pyspark.sql import functions as F, types as T

from opsanalytics.operators.ranking import average_ranks, dense_codes, encode_categories, fill_forward
from opsanalytics.operators.relational import (
    append_by_name, deduplicate, duplicate_rows, fill_nulls, impute_from_peers, keep_frequent_keys, lookup_first,
    normalize_headers, profile_columns, reconcile_counts, recode_values, running_total, skip_first_keys, value_counts,
)
from opsanalytics.operators.reshape import explode_list, flatten_structs, unpivot_columns
from opsanalytics.operators.stats import linear_fit, pearson_matrix, spearman_matrix, strong_pairs
from opsanalytics.sources.catalog import stage_table
from opsanalytics.sources.tables import write_table


def test_normalize_headers(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["In Quality Insp.", " Restricted-Use Stock", "In Transfer (Plant)"])
    assert normalize_headers(df).columns == ["In_Quality_Insp.", "Restricted-Use_Stock", "In_Transfer_Plant"]
    with pytest.raises(ValueError):
        normalize_headers(spark.createDataFrame([(1, 2)], ["Qty Open", "Qty_Open"]))


def test_recode_and_fill(spark):
    df = spark.createDataFrame([("Y",), ("Yeses",), ("N",), ("Noo",), ("yes",), (None,)], "v string")
    got = [r[0] for r in df.select(recode_values("v", {"Y": "Yes", "Yeses": "Yes", "N": "No", "Noo": "No"})).collect()]
    assert got == ["Yes", "Yes", "No", "No", "yes", None]
    df = spark.createDataFrame([(None, 5), (3, 6)], "a int, b int")
    assert [r.a for r in fill_nulls(df, {"a": F.col("b")}).collect()] == [5, 3]


def test_running_total_shares_ties(spark):
    df = spark.createDataFrame([("k", 1, 1), ("k", 1, 2), ("k", 2, 4)], "k string, d int, v int")
    got = sorted(r.t for r in running_total(df, ["k"], "d", "v", "t").collect())
    assert got == [3, 3, 7]


def test_deduplicate_groups_nulls_and_is_idempotent(spark):
    df = spark.createDataFrame([(1, "p", None), (2, "p", None), (3, "p", "a"), (4, "q", "a"), (5, "q", "a")],
                               "id int, parcel string, addr string")
    kept = deduplicate(df, ["parcel", "addr"], ["id"])
    assert sorted(r.id for r in kept.collect()) == [1, 3, 4]
    assert sorted(r.id for r in deduplicate(df, ["parcel", "addr"], ["id"], surplus=True).collect()) == [2, 5]
    assert deduplicate(kept, ["parcel", "addr"], ["id"], surplus=True).count() == 0


def test_duplicate_rows_counts_null_keys(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), (7, 3), (8, 4), (8, 5)], "m long, v int")
    got = sorted(((r.m, r.v, r.occurrences) for r in duplicate_rows(df, ["m"]).collect()),
                 key=lambda t: (t[0] is not None, t[0] or 0, t[1]))
    assert got == [(None, 1, 2), (None, 2, 2), (8, 4, 2), (8, 5, 2)]


def test_keep_frequent_and_skip_first(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (2,), (3,)], "k int")
    assert sorted(r.k for r in keep_frequent_keys(df, "k", 2).collect()) == [1, 1, 1]
    keys = spark.createDataFrame([(k,) for k in [5, 3, 3, None, 9, 1]], "k int")
    assert sorted(r.k for r in skip_first_keys(keys, "k", 2).collect()) == [5, 9]
    assert skip_first_keys(keys, "k", 10).count() == 0


def test_impute_and_lookup(spark):
    df = spark.createDataFrame([(1, "p", None), (2, "p", "b st"), (3, "p", "a st"), (4, "q", None)],
                               "id int, parcel string, addr string")
    got = {r.id: r.addr for r in impute_from_peers(df, "parcel", "addr").collect()}
    assert got == {1: "a st", 2: "b st", 3: "a st", 4: None}
    prices = spark.createDataFrame([("x", 2, 9.0), ("x", 1, 4.0), ("y", 1, 1.0)], "key string, row_no int, p double")
    lines = spark.createDataFrame([("x",), ("x",), ("z",)], "key string")
    out = lookup_first(lines, prices, "key", "row_no", ["p"]).collect()
    assert sorted((r.key, r.p) for r in out) == [("x", 4.0), ("x", 4.0), ("z", None)]


def test_append_by_name_widens_conflicts(spark):
    a = spark.createDataFrame([(1, 10)], "id int, qty int")
    b = spark.createDataFrame([("x", "ten", 3)], "id string, qty string, extra int")
    out = append_by_name([a, b], source_col="file", labels=["a.xlsx", "b.xlsx"])
    assert out.columns == ["id", "qty", "extra", "file"]
    assert sorted(tuple(r) for r in out.collect()) == [("1", "10", None, "a.xlsx"), ("x", "ten", 3, "b.xlsx")]


def test_value_counts_and_profile(spark):
    df = spark.createDataFrame([("Y",), ("Y",), (None,), ("",)], "v string")
    assert {r.v: r.counting for r in value_counts(df, "v").collect()} == {"Y": 2, None: 0, "": 1}
    prof = profile_columns(spark.createDataFrame([(1, None), (None, "x"), (3, "")], "a bigint, `b c` string"))
    assert [tuple(r) for r in prof.orderBy("position").collect()] == [
        (1, "a", "bigint", 1, 1 / 3), (2, "b c", "string", 1, 1 / 3)]


def test_reconcile_counts(spark):
    a = spark.range(3)
    row = reconcile_counts(a, a.union(a)).first()
    assert (row.rows_before, row.rows_after, row.changed) == (3, 6, True)


def test_category_codes(spark):
    df = spark.createDataFrame([("b",), ("B",), (None,), ("a",), ("b",)], "v string")
    assert [r.v_code for r in encode_categories(df.withColumn("i", F.monotonically_increasing_id()), ["v"])
            .orderBy("i").collect()] == [2, 0, -1, 1, 2]
    many = spark.range(5000).select((F.col("id") * 7 % 1000).cast("string").alias("v")).repartition(16)
    codes = {r.v: r.code for r in dense_codes(many, "v").collect()}
    assert sorted(codes.values()) == list(range(1000))
    assert [codes[v] for v in sorted(codes)] == list(range(1000))


def test_average_ranks(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (3.0,), (None,)], "x double")
    assert sorted((r.x, r.rank) for r in average_ranks(df, "x").collect()) == [(1.0, 1.0), (2.0, 2.5), (3.0, 4.0)]


def test_pearson_matrix_masks_pairs_and_constants(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, None, 5.0), (4.0, 8.5, 5.0)],
                               "a double, b double, c double")
    m = {(r.col_a, r.col_b): r.r for r in pearson_matrix(df, ["a", "b", "c"]).collect()}
    assert len(m) == 9
    assert m[("a", "c")] is None and m[("c", "c")] is None
    assert m[("a", "a")] == pytest.approx(1.0)
    assert m[("a", "b")] == pytest.approx(m[("b", "a")])
    # Brute force over the rows where both are present.
    xs, ys = [1.0, 2.0, 4.0], [2.0, 4.0, 8.5]
    mx, my = sum(xs) / 3, sum(ys) / 3
    r = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / math.sqrt(
        sum((x - mx) ** 2 for x in xs) * sum((y - my) ** 2 for y in ys))
    assert m[("a", "b")] == pytest.approx(r)


def test_spearman_ties(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (2.0, 3.0), (3.0, 4.0), (None, 9.0)], "x double, y double")
    m = {(r.col_a, r.col_b): r.r for r in spearman_matrix(df, ["x", "y"]).collect()}
    assert m[("x", "y")] == pytest.approx(0.948683, abs=1e-6)


def test_linear_fit(spark):
    df = spark.createDataFrame([("a", 1.0, 3.0), ("a", 2.0, 5.0), ("a", 3.0, 7.0), ("b", 1.0, 1.0), ("b", 1.0, 2.0)],
                               "g string, x double, y double")
    fits = {r.g: r for r in linear_fit(df, "x", "y", ["g"]).collect()}
    assert (fits["a"].n, fits["a"].slope, fits["a"].intercept, fits["a"].r2) == (3, pytest.approx(2.0),
                                                                                  pytest.approx(1.0), pytest.approx(1.0))
    assert fits["b"].slope is None and fits["b"].r2 is None


def test_reshape(spark):
    df = spark.createDataFrame([(1, 10, None)], "id int, a int, b int")
    assert [tuple(r) for r in unpivot_columns(df, ["id"]).collect()] == [(1, "a", 10), (1, "b", None)]
    lists = spark.createDataFrame([(1, [1, 2]), (2, []), (3, None)], "id int, xs array<int>")
    assert explode_list(lists, "xs").count() == 4
    nested = spark.createDataFrame([(1, ((2, "x"), 3))], "id int, p struct<q: struct<r: int, s: string>, t: int>")
    assert flatten_structs(nested).columns == ["id", "p.q.r", "p.q.s", "p.t"]


def test_results_survive_repartitioning(spark):
    df = spark.createDataFrame([(i % 7, float(i)) for i in range(200)], "k int, v double")
    one = sorted(tuple(r) for r in average_ranks(df, "v").collect())
    many = sorted(tuple(r) for r in average_ranks(df.repartition(13), "v").collect())
    assert one == many


def test_projection_helpers(spark):
    from opsanalytics.operators.relational import (
        cast_columns, count_unique, drop_incomplete, group_max, group_sum, left_enrich, ratio_of_sums,
        reorder_columns, select_rename, top_rows, update_columns,
    )
    df = spark.createDataFrame([("a", "1", 2.0), ("a", "x", None), ("b", "3", 4.0)], ["Plant #", "Qty (pc)", "val"])
    renamed = select_rename(df, {"Plant #": "plant", "Qty (pc)": "qty", "val": "val"})
    assert renamed.columns == ["plant", "qty", "val"]
    typed = cast_columns(renamed, {"qty": "bigint"}, strict=False)
    assert [r.qty for r in typed.collect()] == [1, None, 3]
    assert drop_incomplete(typed).count() == 2 and drop_incomplete(typed, ["val"]).count() == 2
    upd = update_columns(typed, {"val": F.lit(0.0)}, where=F.col("plant") == "b")
    assert [r.val for r in upd.orderBy("plant", "qty").collect()] == [None, 2.0, 0.0]
    assert reorder_columns(typed, first=["val"], drop=["qty"]).columns == ["val", "plant"]
    sums = {r.plant: r.qty for r in group_sum(typed, ["plant"], ["qty"], having=F.col("qty") > 1).collect()}
    assert sums == {"b": 3}
    peaks = {r.plant: r.top for r in group_max(typed, ["plant"], {"top": F.col("val") / F.col("qty")}).collect()}
    assert peaks == {"a": 2.0, "b": 4.0 / 3}
    ratio = {r.plant: r.ratio for r in ratio_of_sums(typed, ["plant"], "val", "qty").collect()}
    assert ratio["a"] == 200.0
    assert {r.plant: r.n_unique for r in count_unique(typed, ["plant"], "qty").collect()} == {"a": 1, "b": 1}
    names = spark.createDataFrame([(None, "none"), ("a", "A")], "plant string, name string")
    with_nulls = typed.union(spark.createDataFrame([(None, 5, 1.0)], typed.schema))
    joined = left_enrich(with_nulls, names, ["plant"], null_safe=True)
    assert sorted((r.plant or "-", r.name) for r in joined.collect()) == [
        ("-", "none"), ("a", "A"), ("a", "A"), ("b", None)]
    assert [r.plant for r in top_rows(typed, [F.col("val").desc_nulls_last()], 1).collect()] == ["b"]


def test_number_within_groups_splits_hot_groups(spark):
    from opsanalytics.operators.ranking import number_within_groups
    # One group holds most rows; NULL keys form their own group.
    rows = [("hot", i) for i in range(500)] + [(None, 1000 + i) for i in range(3)] + [("cold", 2000)]
    df = spark.createDataFrame(rows, "k string, id long").repartition(7)
    got = {r.id: r.row_num for r in number_within_groups(df, ["k"], "id").collect()}
    assert [got[i] for i in range(500)] == list(range(1, 501))
    assert [got[1000 + i] for i in range(3)] == [1, 2, 3] and got[2000] == 1


def test_fill_forward_across_partitions(spark):
    from opsanalytics.operators.ranking import fill_forward
    rows = [("big", i, "h" + str(i) if i % 97 == 0 else None) for i in range(1, 1000)] + [
        ("small", 1, None), ("small", 2, "x"), ("small", 3, None), (None, 1, "n"), (None, 2, None)]
    df = spark.createDataFrame(rows, "g string, o int, v string").repartition(9)
    got = {(r.g, r.o): r.v_filled for r in fill_forward(df, "g", "o", ["v"]).collect()}
    for i in range(1, 1000):
        last = (i // 97) * 97
        assert got[("big", i)] == ("h" + str(last) if last else None)
    assert [got[("small", i)] for i in (1, 2, 3)] == [None, "x", "x"]
    assert [got[(None, i)] for i in (1, 2)] == ["n", "n"]


def test_strong_pairs_of_one_column(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 4.0, 1.0), (3.0, 6.0, 2.5)], ["a", "b", "c"])
    matrix = pearson_matrix(df, ["a", "b", "c"])
    assert {(r.col_a, r.col_b) for r in strong_pairs(matrix, 0.5, "b").collect()} == {("b", "a"), ("b", "b")}
    assert {r.r for r in pearson_matrix(df.limit(0), ["a", "b"]).collect()} == {None}


def test_any_column_names_are_accepted(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", 2), (2, None, 3), (3, None, 4)], "`In_Quality_Insp.` int, `buyer's name` string, id int")
    profile = {r.column_name: (r.position, r.data_type, r.null_count) for r in profile_columns(df).collect()}
    assert profile == {"In_Quality_Insp.": (1, "int", 0), "buyer's name": (2, "string", 2), "id": (3, "int", 0)}
    filled = fill_forward(df.withColumn("g", F.lit(1)), "g", "id", ["buyer's name"])
    assert filled.columns == [*df.columns, "g", "buyer's name_filled"]
    assert [r[-1] for r in filled.orderBy("id").collect()] == ["a", "a", "a"]
    staged = stage_table(df, "staged_names", str(tmp_path / "t"), T.StructType([T.StructField(n, T.StringType()) for n in "abc"]))
    assert [tuple(r) for r in staged.orderBy("a").collect()][0] == ("1", "a", "2")


def test_an_empty_partitioned_table_is_read_back(spark, tmp_path):
    df = spark.createDataFrame([], "id long, month date")
    stored = write_table(df, str(tmp_path / "t"), ["month"])
    assert stored.columns == ["id", "month"] and stored.collect() == []


def test_correlations_with_missing_and_constant_values(spark):
    import numpy as np

    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 3)) * 1e-3 + 1e6
    x[:, 2] = x[:, 0] * 2 + x[:, 1]
    rows = [(*map(float, r), 0.1, None if i % 3 else float(i), 7.0 if i % 3 else None) for i, r in enumerate(x)]
    df = spark.createDataFrame(rows, "`a.b` double, b double, c double, constant double, `some` double, others double").repartition(7)
    found = {(r.col_a, r.col_b): r.r for r in pearson_matrix(df, df.columns).collect()}
    assert len(found) == 36 and all(found[a, b] == found[b, a] for a, b in found)
    assert found["a.b", "c"] == pytest.approx(np.corrcoef(x[:, 0], x[:, 2])[0, 1], abs=1e-6)
    assert found["some", "some"] == pytest.approx(1.0)
    assert all(found[c, o] is None for c in df.columns for o in ("constant", "others"))


def test_rank_correlation_with_one_frequent_value(spark):
    import pandas as pd

    rows = [(float(i % 50 if i % 10 == 0 else 0), float(i * 7 % 100), None if i == 5 else 1.0 * (i % 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "x double, y double, z double").repartition(5)
    want = pd.DataFrame(rows, columns=list("xyz")).dropna().corr("spearman")
    for r in spearman_matrix(df, ["x", "y", "z"]).collect():
        assert r.r == pytest.approx(want.loc[r.col_a, r.col_b])
