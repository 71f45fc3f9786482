"""Incremental sync on a hand-made listing: selection, change detection, copy, retry."""

from __future__ import annotations

import hashlib
import io
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from given_tables import data_dir
from touchline.operators.joins import join_in_place
from touchline.plans import sync
from touchline.sources.files import copy_files, deal_by_size

# Listing entries made up for the test: (path, type, listed hash).
LISTING = [
    ("data/events/1.json", "blob", "a"),
    ("data/events/2.json", "blob", "b2"),
    ("data/matches/1/20.json", "blob", "c"),
    ("data/dir.json", "tree", "e"),
    ("data/UPPER.JSON", "blob", "f"),
    ("doc/spec.json", "blob", "g"),
    ("database/x.json", "blob", "h"),
    ("data/metadata/x.json", "blob", "i"),
]
PREVIOUS = [("data/events/1.json", "a"), ("data/events/2.json", "b1"), ("data/events/gone.json", "d")]


def _content(path: str) -> bytes:
    return ("{\"file\": \"%s\"}" % path).encode("utf-8")


def _setup(spark, served_paths):
    listing = spark.createDataFrame([(p, t, s, 10) for p, t, s in LISTING],
                                    "path string, type string, sha string, size bigint")
    objects = spark.createDataFrame([(p, _content(p)) for p in served_paths], "path string, content binary")
    root = tempfile.mkdtemp(prefix="touchline-sync-")
    return listing, objects, root + "/state", root + "/raw"


def _all_served():
    return [p for p, t, _ in LISTING if t == "blob"]


def test_first_sync_copies_every_selected_file(spark):
    listing, objects, state, raw = _setup(spark, _all_served())
    assert sync.run_sync(listing, objects, state, raw).n_changed == 5


def test_listing_of_a_directory_tree(spark):
    from touchline.sources.files import list_files_with_hashes

    root = tempfile.mkdtemp(prefix="touchline-tree-")
    files = {"a.json": b"{}", "d/_under.json": b"[1]", "d/.hidden": b"x", "d/e/empty.json": b""}
    for rel, data in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as f:
            f.write(data)
    got = {r["path"]: (r["n_bytes"], r["sha"]) for r in list_files_with_hashes(spark, root).collect()}
    assert got == {rel: (len(d), hashlib.sha1(b"blob %d\x00" % len(d) + d).hexdigest()) for rel, d in files.items()}


def test_every_selected_file_is_new_without_a_manifest(spark, tmp_path):
    listing = spark.read.parquet(f"{data_dir('sf0.001')}/repo_tree_snapshots.parquet")
    listing.write.parquet(str(tmp_path / "repo_tree_snapshots.parquet"))
    assert sync.changed_files(spark, str(tmp_path)).count() == sync.manifest_snapshot(spark, str(tmp_path)).count() > 0


def test_second_sync_on_the_same_state_copies_nothing(spark, tmp_path):
    state, raw = str(tmp_path / "state"), str(tmp_path / "raw")
    first = sync.incremental_sync(spark, data_dir("sf0.001"), state, raw)
    failed = first.where("not copied").count()
    assert first.where("copied").count() > 0
    second = sync.incremental_sync(spark, data_dir("sf0.001"), state, raw)
    assert second.where("copied").count() == 0 and second.count() == failed


def test_run_that_died_before_saving_its_manifest_can_be_repeated(spark, monkeypatch):
    listing, objects, state, raw = _setup(spark, _all_served())

    def die(*args):
        raise RuntimeError("stopped before saving")

    with monkeypatch.context() as patch:
        patch.setattr(sync, "save_manifest", die)
        with pytest.raises(RuntimeError):
            sync.run_sync(listing, objects, state, raw)
    assert sync.run_sync(listing, objects, state, raw).n_changed == 5
    assert sync.run_sync(listing, objects, state, raw).n_changed == 0


def _source_folder(root, missing=()):
    """A source folder and its tree document, made up from the listing."""
    for path, kind, _ in LISTING:
        if kind == "blob" and path not in missing:
            file = root / "source" / path
            file.parent.mkdir(parents=True, exist_ok=True)
            file.write_bytes(_content(path))
    (root / "tree.json").write_text(json.dumps({"sha": "x", "tree": [
        {"path": p, "type": t, "sha": s, "mode": "100644"} for p, t, s in LISTING]}, indent=1))
    return str(root / "source"), str(root / "raw zone"), str(root / "manifest.json"), str(root / "tree.json")


def test_sync_from_a_source_folder(spark, tmp_path):
    source, raw, manifest, tree = _source_folder(tmp_path, missing=["data/events/2.json"])
    (tmp_path / "manifest.json").write_text(json.dumps(dict(PREVIOUS)))
    rows = {r["path"]: r for r in sync.sync_source_tree(spark, source, raw, manifest, tree).collect()}
    assert set(rows) == {"data/events/2.json", "data/matches/1/20.json", "database/x.json", "data/metadata/x.json"}
    lost = rows.pop("data/events/2.json")
    assert not lost["ok"] and lost["n_bytes"] is None and lost["written_sha"] is None and lost["error"]
    for path, row in rows.items():
        data = _content(path)
        with open(os.path.join(raw, row["target_path"]), "rb") as f:
            assert f.read() == data
        assert row["ok"] and row["error"] is None and row["n_bytes"] == len(data)
        assert row["written_sha"] == hashlib.sha1(b"blob %d\x00" % len(data) + data).hexdigest()
    saved = json.loads((tmp_path / "manifest.json").read_text())
    assert saved == {"data/events/1.json": "a", "data/events/2.json": "b1", "data/matches/1/20.json": "c",
                     "database/x.json": "h", "data/metadata/x.json": "i"}
    again = sync.sync_source_tree(spark, source, raw, manifest, tree).collect()
    assert [r["path"] for r in again] == ["data/events/2.json"]


def test_sync_of_a_listed_folder_without_a_manifest(spark, tmp_path):
    source, raw, manifest, _ = _source_folder(tmp_path)
    assert sync.sync_source_tree(spark, source, raw, manifest).where("ok").count() == 5
    assert sync.sync_source_tree(spark, source, raw, manifest).count() == 0


def test_last_entry_of_a_repeated_path_counts(spark, tmp_path):
    # A tree document made up for the test.
    entries = [("data/a.json", "blob", "1"), ("data/b.json", "blob", "2"), ("data/a.json", "blob", "3"), ("data/a.json", "tree", "4")]
    (tmp_path / "tree.json").write_text(json.dumps({"tree": [dict(zip(("path", "type", "sha"), entry)) for entry in entries]}))
    selected = sync.select_json_files(sync.read_tree_document(spark, str(tmp_path / "tree.json")))
    assert sorted((r.path, r.sha) for r in sync.next_manifest_snapshot(selected).collect()) == [("data/a.json", "3"), ("data/b.json", "2")]


@pytest.mark.parametrize("text", [
    '{"data/a.json": "x", "data/b.json": "y"', '{\n"data/a.json": "x",\n"data/b.json": "y"', '{\n"data/a.json": "x",\n"data/b.js', "", "null",
    '[{"data/a.json": "x"}]', '{"data/a.json": "x"} {"data/b.json": "y"}', '{"data/a.json": "x"}\n{"data/b.json": "y"}', '{"a": "x",}',
    '{\n"a": "x"\n"b": "y"\n}', '{\n"a": "x"\n"b": "y",\n}', '{\n"a": "x",\n,"b": "y"\n}', '{"a": "x"}\nend', '"a": "x"', '{\n,"a": "x"\n}'])
def test_broken_manifest_stops_the_sync(spark, tmp_path, text):
    source, raw, manifest, tree = _source_folder(tmp_path)
    (tmp_path / "manifest.json").write_text(text)  # broken on purpose
    with pytest.raises(ValueError, match="not one whole JSON object"):
        sync.sync_source_tree(spark, source, raw, manifest, tree)
    assert not os.path.exists(raw) and (tmp_path / "manifest.json").read_text() == text


def test_a_large_file_has_a_task_of_its_own(spark):
    files = spark.createDataFrame([(f"{k}.json", 10) for k in range(200)] + [("large.json", 5000), ("unknown.json", None)],
                                  "path string, n_bytes bigint")
    dealt = deal_by_size(files, 8).withColumn("task", F.spark_partition_id()).collect()
    assert len(dealt) == 202
    task = next(r.task for r in dealt if r.path == "large.json")
    assert [r.path for r in dealt if r.task == task] == ["large.json"]


def test_file_contents_are_not_shuffled(spark, tmp_path):
    snapshots, manifest = sync._tables(spark, data_dir("sf0.001"))
    changed = sync.changed_against(sync.select_json_files(sync.commit_listing(snapshots)), manifest)
    objects = spark.read.parquet(f"{data_dir('sf0.001')}/source_objects.parquet")
    for max_rows in (1_000_000, 3):
        joined = join_in_place(objects, changed.select("path"), "path", max_rows)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        exchanges = [line for line in plan.splitlines() if "Exchange hash" in line or "Exchange Round" in line]
        assert exchanges == [] or all("content" not in line for line in exchanges)
        assert "SortMergeJoin" not in plan.split("BroadcastExchange")[0]
        assert joined.count() == objects.join(changed, "path").count()


def test_tree_document_without_a_tree_is_an_error(spark, tmp_path):
    (tmp_path / "tree.json").write_text('{"message": "not found"}')
    with pytest.raises(ValueError, match="no array 'tree'"):
        sync.read_tree_document(spark, str(tmp_path / "tree.json"))


def test_exactly_one_json_value(spark):
    # Texts made up for the test.
    valid = ['{"a":1}', '{"a":1,"a":2}', "[" * 1100 + "]" * 1100, '{"a":' * 3000 + "1" + "}" * 3000, "1",
             ' "x" \n', "null", "9" * 2000]
    invalid = ['{"a":1} trailing', "[1] [2]", '{"a":1}}', "", "  ", "1,2", '1,"w":2', '1,"marker":1}',
               '1],"marker":1}', "NaN", "{'a':1}", "[1,]", "01", "[1", "\ufeff1", '"a\nb"']
    texts = [(text, True) for text in valid] + [(text, False) for text in invalid]
    objects = spark.createDataFrame([(f"{i}.json", bytearray(text.encode())) for i, (text, _) in enumerate(texts)]
                                    + [("bytes.json", bytearray(b'"\xff"'))], "path string, content binary")
    got = {r["path"]: (r["valid"], r["top_level"]) for r in sync.check_json_validity(objects).collect()}
    assert [got[f"{i}.json"][0] for i in range(len(texts))] == [ok for _, ok in texts]
    assert [got[f"{i}.json"][1] for i in range(5)] == ["object", "object", "array", "object", "scalar"]
    assert got["bytes.json"] == (False, None)
