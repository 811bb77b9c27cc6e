"""The upload stream: restart after a stop, replay of a batch, late older versions."""

import os
import tempfile
from collections import Counter

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tclens.streaming.ingest import current_versions, hourly_counts, quarantine_table, run_to_end

import upload_reference as ref


def _write(folder, name, pdf, mtime):
    path = os.path.join(folder, name)
    pq.write_table(pa.Table.from_pandas(pdf, preserve_index=False), path)
    os.utime(path, (mtime, mtime))


def _expected(pdf):
    rows = [
        dict(file_name=r.file_name, line_no=int(r.line_no), sent_at=r.sent_at.to_pydatetime(),
             received_at=r.received_at.to_pydatetime(), line=r.line)
        for r in pdf.itertuples()
    ]
    return ref.classify(rows)


def test_stream_survives_restart_and_replay(spark, data_root):
    pdf = pd.read_parquet(f"{data_root}/sf0.1/upload_lines.parquet")
    deliveries = sorted(pdf.groupby(["file_name", "received_at"]), key=lambda kv: kv[0][1])
    source = tempfile.mkdtemp(prefix="tclens-stream-src-")
    root = tempfile.mkdtemp(prefix="tclens-stream-out-")
    parts = []
    for i, (_, part) in enumerate(deliveries):
        if i == len(deliveries) - 1:
            # The last delivery arrives in two files: header and first lines, then the rest.
            half = len(part) // 2
            ordered = part.sort_values("line_no")
            parts += [ordered.iloc[:half], ordered.iloc[half:]]
        else:
            parts.append(part)
    # A copy of an early file arrives again at the end: its rows must count once.
    parts.append(parts[0])
    first, rest = parts[: len(parts) // 2], parts[len(parts) // 2:]
    for i, part in enumerate(first):
        _write(source, f"part-{i:03d}.parquet", part, 1_000_000 + i)
    run_to_end(spark, source, root, max_files_per_trigger=1)
    for j, part in enumerate(rest):
        i = len(first) + j
        _write(source, f"part-{i:03d}.parquet", part, 1_000_000 + i)
    run_to_end(spark, source, root, max_files_per_trigger=1)

    classified = _expected(pdf)
    want_current = ref.current_versions(classified)

    def check():
        got = {
            (r.kind, r.sample_id): (r.file_name, r.line_no, r.sent_at.replace(tzinfo=None), r.critical_temp)
            for r in current_versions(spark, root).collect()
        }
        assert got == want_current
        want_counts = Counter()
        for r in classified:
            if r["status"] in ("valid", "bad"):
                hour = r["received_at"].replace(minute=0, second=0, microsecond=0)
                want_counts[(hour, r["kind"], r["status"])] += 1
        got_counts = Counter()
        for r in hourly_counts(spark, root).collect():
            hour = r.hour.replace(tzinfo=None)
            got_counts[(hour, r.kind, "valid")] += r.valid_lines
            got_counts[(hour, r.kind, "bad")] += r.bad_lines
        assert +got_counts == +want_counts
        bad = {(r.file_name, r.line_no, r.reason) for r in quarantine_table(spark, root).collect()}
        assert bad == {(r["file_name"], r["line_no"], r["reason"]) for r in classified if r["status"] == "bad"}

    check()
    # Forget that the last batch committed: the restart replays it and must not double anything.
    commits = os.path.join(root, "_checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    run_to_end(spark, source, root, max_files_per_trigger=1)
    check()


def test_lines_before_their_header_and_without_one(spark):
    source, root = tempfile.mkdtemp(prefix="tclens-stream-src-"), tempfile.mkdtemp(prefix="tclens-stream-out-")
    at = pd.Timestamp("2026-05-10 12:30")

    def send(part, mtime, name, lines):
        rows = [(f"a/{name}_descriptors.csv", n, at, at, line) for n, line in lines]
        frame = pd.DataFrame(rows, columns=["file_name", "line_no", "sent_at", "received_at", "line"])
        frame = frame.astype({"line_no": "int32", "sent_at": "datetime64[us]", "received_at": "datetime64[us]"})
        _write(source, f"{part}.parquet", frame, mtime)
        run_to_end(spark, source, root)
        return [(r.valid_lines, r.bad_lines) for r in hourly_counts(spark, root).collect()]

    # Made-up uploads: the header of the first comes last, that of the second never.
    assert send("one", 1_000_000, "late", [(2, "1,2,10.0"), (3, "x")]) == [(0, 2)]
    assert send("two", 1_000_001, "none", [(2, "5,2,1.0"), (3, " ")]) == [(0, 3)]
    assert current_versions(spark, root).count() == 0
    assert send("three", 1_000_002, "late", [(1, "sample_id,number_of_elements,critical_temp")]) == [(1, 2)]
    assert [(r.sample_id, r.critical_temp) for r in current_versions(spark, root).collect()] == [(1, 10.0)]
    assert {(r.file_name, r.line_no) for r in quarantine_table(spark, root).collect()} == {("a/late_descriptors.csv", 3), ("a/none_descriptors.csv", 2)}
