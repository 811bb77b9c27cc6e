"""Upload parsing and the upload jobs, checked line by line against a plain-Python reading."""

import datetime as dt

import pandas as pd
import pytest

from tclens.plans import uploads
from tclens.sources.uploads import parse_lines, read_upload_lines

import upload_reference as ref

SCHEMA = "file_name string, line_no int, sent_at timestamp, received_at timestamp, line string"
T0 = dt.datetime(2026, 3, 1, 10, 0, 0)
T1 = dt.datetime(2026, 3, 1, 10, 5, 0)
T2 = dt.datetime(2026, 3, 4, 8, 0, 0)

# Made-up uploads for the test: each line exercises one rule.
HANDMADE = [
    ("lab001/upload_1_descriptors.csv", 1, T0, T1, "sample_id,number_of_elements,mean_x,critical_temp"),
    ("lab001/upload_1_descriptors.csv", 2, T0, T1, "10,3,1.5,20.25"),
    ("lab001/upload_1_descriptors.csv", 3, T0, T1, " 11 ,\t2, 2e-3 ,3.5\r"),
    ("lab001/upload_1_descriptors.csv", 4, T0, T1, "   \t"),
    ("lab001/upload_1_descriptors.csv", 5, T0, T1, "sample_id,number_of_elements,mean_x,critical_temp"),
    ("lab001/upload_1_descriptors.csv", 6, T0, T1, "12,3,NaN,1"),
    ("lab001/upload_1_descriptors.csv", 7, T0, T1, "13,3,1e999,1"),
    ("lab001/upload_1_descriptors.csv", 8, T0, T1, '14,3,"12,5",1'),
    ("lab001/upload_1_descriptors.csv", 9, T0, T1, "15,3,1.0"),
    ("lab001/upload_1_descriptors.csv", 10, T0, T1, "16,3,1.0,2,9"),
    ("lab001/upload_1_descriptors.csv", 11, T0, T1, ",3,1.0,2"),
    ("lab001/upload_1_descriptors.csv", 12, T0, T1, "17,3.0,1.0,2"),
    ("lab001/upload_1_descriptors.csv", 13, T0, T1, "18,3,,"),
    ("lab001/upload_1_descriptors.csv", 14, T0, T1, "1.2.3,3,1,2"),
    ("lab001/upload_1_descriptors.csv", 15, T0, T1, "19,3,#REF!,2"),
    ("lab001/upload_1_descriptors.csv", 15, T0, T1, "19,3,#REF!,2"),
    ("lab001/upload_1_descriptors.csv", 16, T0, T1, "20,3,.5,+7"),
    ("lab002/upload_2_compositions.csv", 1, T0, T2, "critical_temp,sample_id,H,O,material"),
    ("lab002/upload_2_compositions.csv", 2, T0, T2, '9.5,10,1,2,"H1O2"'),
    ("lab002/upload_2_compositions.csv", 3, T0, T2, "n/a,21,0,1,O1"),
    ("lab002/upload_2_compositions.csv", 4, T0, T2, "?,22,0,1,"),
    ("lab002/upload_2_compositions.csv", 5, T0, T2, '4,23,0,1,"Ba, Cu"'),
    ("lab002/upload_2_compositions.csv", 6, T0, T2, "4,24,0,1,O1,extra"),
    ("lab002/upload_2_compositions.csv", 7, T0, T2, '5,25,0,1,"unclosed, quote'),
]


def _reference(rows):
    return ref.classify([dict(zip(["file_name", "line_no", "sent_at", "received_at", "line"], r)) for r in rows])


def _spark_status(df):
    return {
        (r.file_name, r.line_no, r.received_at.replace(tzinfo=None)): (r.status, r.reason)
        for r in parse_lines(df).collect()
    }


def _check_against_reference(df, rows):
    want = {(r["file_name"], r["line_no"], r["received_at"]): (r["status"], r["reason"]) for r in _reference(rows)}
    got = _spark_status(df)
    assert got == want


def test_handmade_lines(spark):
    df = spark.createDataFrame(HANDMADE, SCHEMA)
    _check_against_reference(df, HANDMADE)
    status = _spark_status(df)
    d = "lab001/upload_1_descriptors.csv"
    assert status[(d, 3, T1)] == ("valid", None)
    assert status[(d, 4, T1)] == ("skipped", None)
    assert status[(d, 5, T1)] == ("skipped", None)
    assert status[(d, 7, T1)] == ("bad", "bad_value")
    assert status[(d, 8, T1)] == ("bad", "bad_value")
    assert status[(d, 9, T1)] == ("bad", "field_count")
    assert status[(d, 11, T1)] == ("bad", "bad_id")
    assert status[(d, 12, T1)] == ("bad", "bad_value")
    assert status[(d, 13, T1)] == ("valid", None)
    c = "lab002/upload_2_compositions.csv"
    assert status[(c, 5, T2)] == ("valid", None)
    assert status[(c, 6, T2)] == ("bad", "field_count")
    assert status[(c, 7, T2)] == ("valid", None)


def _table_rows(data_dir):
    pdf = pd.read_parquet(f"{data_dir}/upload_lines.parquet")
    return [
        (r.file_name, int(r.line_no), r.sent_at.to_pydatetime(), r.received_at.to_pydatetime(), r.line)
        for r in pdf.itertuples()
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_lines_match_reference(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = _table_rows(data_dir)
    df = uploads.upload_lines(spark, data_dir)
    _check_against_reference(df, rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_reference(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = _table_rows(data_dir)
    classified = _reference(rows)
    # quarantine
    got = {(r.file_name, r.line_no, r.reason) for r in uploads.upload_quarantine(spark, data_dir).collect()}
    assert got == {(r["file_name"], r["line_no"], r["reason"]) for r in classified if r["status"] == "bad"}
    # per-delivery summary
    summary = {(r.file_name, r.received_at.replace(tzinfo=None)): r for r in uploads.upload_file_summary(spark, data_dir).collect()}
    deliveries = {(r["file_name"], r["received_at"]) for r in classified}
    assert set(summary) == deliveries
    for key in deliveries:
        mine = [r for r in classified if (r["file_name"], r["received_at"]) == key]
        s = summary[key]
        assert s.data_lines == sum(r["line_no"] > 1 and r["status"] != "skipped" for r in mine)
        assert s.valid_lines == sum(r["status"] == "valid" for r in mine)
        assert s.bad_lines == sum(r["status"] == "bad" for r in mine)
        assert s.lag_seconds == pytest.approx((key[1] - mine[0]["sent_at"]).total_seconds())
    # sample versions
    versions = {
        (r.kind, r.sample_id): (r.n_versions, r.first_sent_at.replace(tzinfo=None), r.last_sent_at.replace(tzinfo=None), r.min_temp, r.max_temp)
        for r in uploads.upload_sample_versions(spark, data_dir).collect()
    }
    assert versions == ref.sample_versions(classified)


def test_schema_inference(spark):
    # Made-up file for the test: one integer, one decimal, one text column, a missing marker.
    rows = [
        ("lab9/upload_9_descriptors.csv", 1, T0, T1, "sample_id,x,name,y"),
        ("lab9/upload_9_descriptors.csv", 2, T0, T1, "1,2.5,a,NA"),
        ("lab9/upload_9_descriptors.csv", 3, T0, T1, "2,3,b,4"),
        ("lab9/upload_9_descriptors.csv", 4, T0, T1, "3,1e3,c"),
        ("lab9/upload_9_descriptors.csv", 2, T0, T2, "1,2.5,a,NA"),
    ]
    df = read_upload_lines(spark.createDataFrame(rows, SCHEMA))
    got = {(r.position, r.column_name): (r.inferred_type, r.n_missing) for r in uploads.infer_schema(df).collect()}
    assert got == {(0, "sample_id"): ("bigint", 0), (1, "x"): ("double", 0), (2, "name"): ("string", 0), (3, "y"): ("double", 1)}


def test_schema_of_a_file_without_data_lines(spark):
    # Made-up files for the test: one with a header alone, one whose only other line has too few fields.
    rows = [("a/u_descriptors.csv", 1, T0, T1, "sample_id,x"), ("b/u_descriptors.csv", 1, T0, T1, "sample_id,x"), ("b/u_descriptors.csv", 2, T0, T1, "1")]
    got = uploads.infer_schema(read_upload_lines(spark.createDataFrame(rows, SCHEMA))).collect()
    assert len(got) == 4 and {(r.inferred_type, r.n_missing) for r in got} == {("string", 0)}


def test_large_whole_numbers_are_kept(spark):
    # A made-up upload with an element count beyond 32 bits, which is a valid integer.
    rows = [("a/u_descriptors.csv", 1, T0, T1, "sample_id,number_of_elements,critical_temp"), ("a/u_descriptors.csv", 2, T0, T1, "1,3000000000,4.5")]
    parsed = parse_lines(read_upload_lines(spark.createDataFrame(rows, SCHEMA)))
    table = spark.createDataFrame([(1, 2, 3.0)], "sample_id long, number_of_elements int, critical_temp double")
    current = uploads.current_rows(parsed, "descriptors", table)
    assert current.first().number_of_elements == 3_000_000_000
    assert [r.number_of_elements for r in uploads.merge_current(table, current).collect()] == [3_000_000_000]


def test_late_uploads(spark, sf001):
    pdf = pd.read_parquet(f"{sf001}/upload_lines.parquet").drop_duplicates(["file_name", "received_at"])
    got = {r.lab: (r.n_files, r.n_late) for r in uploads.late_uploads_by_lab(spark, sf001).collect()}
    lag = (pdf["received_at"] - pdf["sent_at"]).dt.total_seconds() / 3600
    pdf = pdf.assign(lab=pdf["file_name"].str.split("/").str[0], late=lag > 24)
    want = {lab: (len(g), int(g["late"].sum())) for lab, g in pdf.groupby("lab")}
    assert got == want


def test_current_descriptor_rows(spark, sf001):
    rows = _table_rows(sf001)
    classified = _reference(rows)
    want = {k: v for k, v in ref.current_versions(classified).items() if k[0] == "descriptors"}
    df = uploads.upload_current_descriptors(spark, sf001)
    table_columns = spark.read.parquet(f"{sf001}/descriptors.parquet").columns
    assert df.columns == table_columns + ["file_name", "sent_at"]
    got = {("descriptors", r.sample_id): (r.file_name, r.critical_temp) for r in df.collect()}
    assert got == {k: (v[0], v[3]) for k, v in want.items()}


def test_merged_descriptors(spark, sf001):
    merged = uploads.merged_descriptors(spark, sf001).toPandas()
    table = pd.read_parquet(f"{sf001}/descriptors.parquet")
    current = uploads.upload_current_descriptors(spark, sf001).toPandas()
    uploaded = set(current["sample_id"])
    assert set(merged.loc[merged["source"] == "upload", "sample_id"]) == uploaded
    kept = merged.loc[merged["source"] == "table", "sample_id"]
    assert set(kept) == set(table["sample_id"]) - uploaded
    assert kept.is_unique
    assert len(merged) == len(uploaded) + len(set(table["sample_id"]) - uploaded)


def test_field_split_matches_reference_on_random_lines(spark):
    import random

    from pyspark.sql import functions as F

    from tclens.sources.uploads import split_fields

    rng = random.Random(17)
    alphabet = ['a', '1', '.', 'e', '-', ',', ',', '"', ' ', '\t', '\r', 'x']
    lines = [""] + ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 25))) for _ in range(1500)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: list(r.f) for r in df.select("i", split_fields(F.col("line")).alias("f")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == ref.split(s), repr(s)


def test_validity_rules_match_reference_on_random_lines(spark):
    import random

    rng = random.Random(23)
    # Made-up tokens for the test: numbers in many spellings, junk and edge cases.
    tokens = [
        "0", "7", "-3", "+12", "007", "1.", ".5", "-.5", "1.5e3", "2E-2", "1e", "e1", ".", "-", "+",
        "1.2.3", "NaN", "nan", "inf", "1e999", "-1e400", "", " ", " 4 ", "\t9", '"5"', '"1,5"', "#REF!",
        "?", "n/a", "9223372036854775807", "9223372036854775808", "1_000", "0x1F", "١",
    ]
    header = "sample_id,number_of_elements,x,material"
    rows = [("lab7/upload_7_descriptors.csv", 1, T0, T1, header)]
    for n in range(2, 1500):
        width = rng.choice([4, 4, 4, 3, 5])
        fields = [rng.choice(tokens) for _ in range(width)]
        rows.append(("lab7/upload_7_descriptors.csv", n, T0, T1, ",".join(fields)))
    df = spark.createDataFrame(rows, SCHEMA)
    _check_against_reference(df, rows)


def test_current_composition_rows(spark, sf001):
    classified = _reference(_table_rows(sf001))
    want = {k: v for k, v in ref.current_versions(classified).items() if k[0] == "compositions"}
    df = uploads.upload_current_compositions(spark, sf001)
    assert df.columns == spark.read.parquet(f"{sf001}/compositions.parquet").columns + ["file_name", "sent_at"]
    rows = df.collect()
    assert {("compositions", r.sample_id): (r.file_name, r.critical_temp) for r in rows} == {
        k: (v[0], v[3]) for k, v in want.items()
    }
    assert all(r.material is None or not r.material.startswith('"') for r in rows)


def test_merged_compositions(spark, sf001):
    merged = uploads.merged_compositions(spark, sf001).toPandas()
    table = pd.read_parquet(f"{sf001}/compositions.parquet")
    uploaded = set(uploads.upload_current_compositions(spark, sf001).toPandas()["sample_id"])
    assert set(merged.loc[merged["source"] == "upload", "sample_id"]) == uploaded
    kept = merged.loc[merged["source"] == "table", "sample_id"]
    assert kept.is_unique and set(kept) == set(table["sample_id"]) - uploaded


def test_lab_bias(spark, sf001):
    rows = _reference(_table_rows(sf001))
    latest, known, found = {}, {}, {}
    for r in rows:
        latest[r["file_name"]] = max(latest.get(r["file_name"], r["received_at"]), r["received_at"])
    for kind in ("descriptors", "compositions"):
        table = pd.read_parquet(f"{sf001}/{kind}.parquet", columns=["sample_id", "critical_temp"]).dropna()
        known.update({(kind, i): t for i, t in zip(table.sample_id, table.critical_temp)})
    for r in rows:
        if r["status"] == "valid" and r["received_at"] == latest[r["file_name"]]:
            sample, temperature = (r["fields"][r["header"].index(name)] for name in ("sample_id", "critical_temp"))
            if temperature and (r["kind"], int(sample)) in known:
                found.setdefault(r["file_name"].split("/")[0], []).append((int(sample), float(temperature) - known[r["kind"], int(sample)]))
    got = {r.lab: r for r in uploads.lab_temperature_bias(spark, sf001).collect()}
    assert got.keys() == found.keys() and found
    for lab, pairs in found.items():
        differences = pd.Series([d for _, d in pairs])
        assert (got[lab].n_measurements, got[lab].n_samples) == (len(pairs), len({s for s, _ in pairs}))
        assert got[lab].mean_difference == pytest.approx(differences.mean())
        assert got[lab].std_difference == (pytest.approx(differences.std()) if len(pairs) > 1 else None)
