"""Drop-folder hand-off: eligible files and clash-free destination names on made-up batches."""

from __future__ import annotations

import datetime as dt
import random

from runscope.operators import handoff as ho

T = dt.datetime(2025, 6, 1, 9, 0)
FILES = "batch_id bigint, path string, filename string, copied boolean"


def _catalogue(spark, names, folder=ho.DEFAULT_FOLDER):
    return spark.createDataFrame([(folder, n, T) for n in names], "folder_id string, name string, created_at timestamp_ntz")


def _assign(spark, files, catalogue):
    got = ho.assign_unique_names(spark.createDataFrame(files, FILES), _catalogue(spark, catalogue))
    return {(r["batch_id"], r["path"]): r["dest_name"] for r in got.collect()}


def _split(name):
    i = name.rfind(".")
    return (name, "") if i < 0 else (name[:i], name[i:])


def sequential_names(files, catalogue):
    """Batch after batch: free own names first, then stem_(k).ext with the smallest free k, in path order."""
    taken = set(catalogue)
    out = {}
    for batch in sorted({f[0] for f in files}):
        rows = sorted((f for f in files if f[0] == batch), key=lambda f: f[1])
        used, dest = set(), {}
        for b, path, name, _ in rows:
            if name not in taken and name not in used:
                dest[path] = name
                used.add(name)
        for b, path, name, _ in rows:
            if path in dest:
                continue
            stem, ext = _split(name)
            k = 1
            while f"{stem}_({k}){ext}" in taken or f"{stem}_({k}){ext}" in used:
                k += 1
            dest[path] = f"{stem}_({k}){ext}"
            used.add(dest[path])
        for b, path, name, copied in rows:
            out[(b, path)] = dest[path]
            if copied:
                taken.add(dest[path])
    return out


def test_smallest_free_suffix(spark):
    got = _assign(spark, [(1, "/d/r.csv", "r.csv", True)], ["r.csv", "r_(2).csv"])
    assert got == {(1, "/d/r.csv"): "r_(1).csv"}


def test_literal_names_are_reserved_before_suffixes(spark):
    files = [
        (1, "/d/1/a.csv", "a.csv", True),
        (1, "/d/2/a.csv", "a.csv", True),
        (1, "/d/3/a_(1).csv", "a_(1).csv", True),
        (2, "/d/4/a.csv", "a.csv", False),
        (3, "/d/5/a.csv", "a.csv", True),
    ]
    got = _assign(spark, files, [])
    assert got[(1, "/d/1/a.csv")] == "a.csv"
    assert got[(1, "/d/3/a_(1).csv")] == "a_(1).csv"
    assert got[(1, "/d/2/a.csv")] == "a_(2).csv"
    # Batch 2's copy failed, so its name is free again for batch 3.
    assert got[(2, "/d/4/a.csv")] == "a_(3).csv"
    assert got[(3, "/d/5/a.csv")] == "a_(3).csv"


def test_random_batches_match_a_sequential_allocation(spark):
    rng = random.Random(5)
    # Names chosen to collide across stems: suffixed literals, nested suffixes,
    # no extension, several dots, a leading dot and a different case.
    pool = ["a.csv", "a_(1).csv", "a_(2).csv", "a_(1)_(1).csv", "b.pdf", "B.pdf", "notes",
            "notes_(1)", "x.tar.csv", ".csv", "a.CSV"]
    files = []
    for batch in range(1, 9):
        for i in range(rng.randint(0, 9)):
            name = rng.choice(pool)
            files.append((batch, f"/drop/{batch}/{i:02d}/{name}", name, rng.choice([True, True, False, None])))
    catalogue = ["a.csv", "a_(3).csv", "notes", "b_(1).pdf"]
    got = _assign(spark, files, catalogue)
    assert got == sequential_names(files, catalogue)
    for batch in {f[0] for f in files}:
        names = [got[(f[0], f[1])] for f in files if f[0] == batch]
        assert len(names) == len(set(names))
        assert not set(names) & set(catalogue)


def test_other_folders_do_not_take_names(spark):
    files = spark.createDataFrame([(1, "/d/r.csv", "r.csv", True)], FILES)
    got = ho.assign_unique_names(files, _catalogue(spark, ["r.csv"], folder="OTHER")).collect()
    assert [r["dest_name"] for r in got] == ["r.csv"]


def test_hot_family_matches_a_sequential_allocation(spark):
    # One name dominates: most files of every batch are r.csv, with a few
    # literal r_(k).csv files and catalogue names scattered among them.
    rng = random.Random(11)
    files = []
    for batch in range(1, 121):
        for i in range(rng.randint(5, 30)):
            name = "r.csv" if rng.random() < 0.85 else f"r_({rng.randint(1, 400)}).csv"
            files.append((batch, f"/drop/{batch}/{i:03d}/{name}", name, rng.random() < 0.9))
    catalogue = ["r.csv"] + [f"r_({k}).csv" for k in rng.sample(range(1, 600), 60)]
    got = _assign(spark, files, catalogue)
    assert got == sequential_names(files, catalogue)


def test_suffix_runs_match_a_set():
    rng = random.Random(3)
    runs, plain = ho.SuffixRuns(), set()
    stems = [("a", ".csv"), ("a_(1)", ".csv"), ("b", "")]
    for _ in range(3000):
        stem, k = rng.choice(stems), rng.randint(0, 60)
        if rng.random() < 0.5:
            runs.add(stem, k)
            plain.add((stem, k))
        assert runs.contains(stem, k) == ((stem, k) in plain)
        free = k
        while (stem, free) in plain:
            free += 1
        assert runs.first_free(stem, k) == free
    for stem in stems:
        los, his = runs.lo.get(stem, []), runs.hi.get(stem, [])
        # Runs stay sorted, disjoint and never touch (touching runs are merged).
        assert all(h + 1 < lo for h, lo in zip(his, los[1:]))
        assert sum(h - lo + 1 for lo, h in zip(los, his)) == len([1 for s, _ in plain if s == stem])


def test_transfer_outcomes_count_each_batch_file_once(spark):
    rows = [
        (1, "/drop/a.csv", "a.csv", T, 10, True, True),
        (1, "/drop/a.csv", "a.csv", T, 10, True, True),  # the same poll row twice
        (1, "/drop/b.PDF", "b.PDF", T, 20, True, False),
        (1, "/drop/c.csv", "c.csv", T, 30, False, None),
        (1, "/drop/d.txt", "d.txt", T, 40, False, False),  # not eligible
        (2, "/drop/e.csv", "e.csv", T, 50, None, None),
        (2, "/drop/f.pdf", "f.pdf", T, 60, True, None),
    ]
    dropped = spark.createDataFrame(
        rows,
        "batch_id bigint, path string, filename string, modified_at timestamp_ntz, length bigint, copied boolean, archived boolean",
    )
    got = {r["batch_id"]: tuple(r)[1:] for r in ho.transfer_outcomes(ho.scan_drop_folder(dropped, keep_outcome=True)).collect()}
    # files, copied, moved, copy_failed, archive_failed
    assert got == {1: (3, 2, 1, 1, 1), 2: (2, 1, 0, 1, 1)}


def test_disagreeing_repeats_keep_the_row_with_an_outcome(spark):
    rows = [
        (1, "/drop/a.csv", "a.csv", T, 10, None, None),
        (1, "/drop/a.csv", "a.csv", T, 10, True, False),
        (1, "/drop/a.csv", "a.csv", T, 10, True, True),
    ]
    dropped = spark.createDataFrame(
        rows,
        "batch_id bigint, path string, filename string, modified_at timestamp_ntz, length bigint, copied boolean, archived boolean",
    )
    got = ho.scan_drop_folder(dropped.repartition(3), keep_outcome=True).collect()
    assert [(r["copied"], r["archived"]) for r in got] == [(True, True)]
    assert ho.scan_drop_folder(dropped).columns == ho.DROP_COLUMNS
