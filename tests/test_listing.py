"""Test file discovery that avoids materializing or even listing entire folders. All test data is synthetic."""

import os
import random
from datetime import datetime
from functools import partial
from itertools import batched, count, islice
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from crystal_screen.cli import main
from crystal_screen.jobs.diagnose import diagnose_failures
from crystal_screen.jobs.screen import screen_listed_files
from crystal_screen.models.linear import LinearModel
from crystal_screen.operators.provenance import Selection, with_provenance
from crystal_screen.sources import name_ranges, name_streams
from crystal_screen.sources.commits import OutputFolder
from crystal_screen.sources.file_tree import FileTree
from crystal_screen.sources.folders import Folder
from crystal_screen.sources.listing import list_files
from tests.builders import WARNING_LINE, make_cif_text, make_logged_error
from tests.support import (
    assert_rows_equal,
    read_csv_rows,
    collect_records,
    table,
    write_tree,
)

RUNS = [
    "vae/outputs/run_20240105_101500/cif_all/a.cif",
    "vae/outputs/run_20240105_101500/cif_all/cif_clean/a.cif",
    "vae/outputs/run_20240105_101500/retry/a.cif",
    "vae/outputs/run_20240301_000000/cif_all/a.cif",
    "vae/run_20240105_101500/a.cif",
    "diffusion/trial/20240201/generated_crystals_cif/a.cif",
    "diffusion/trial/a.cif",
    "lm/processed/a.cif",
    "top.cif",
]


@pytest.fixture
def requests(tmp_path, monkeypatch):
    """List local folders through a fake S3 client. Return a function that reads each request's task ID and folder."""
    log = tmp_path / "requests.log"
    log.touch()

    class FakeS3Client:
        def list_objects_v2(self, **request):
            prefix = request["Prefix"]
            start = request.get("ContinuationToken", request["StartAfter"])
            with log.open("a") as log_file:
                log_file.write(f"{TaskContext.get().taskAttemptId()} /{prefix}\n")
            keys = [
                prefix,
                *(
                    prefix + entry.name + "/" * entry.is_dir()
                    for entry in os.scandir(f"/{prefix}")
                ),
            ]
            remaining_keys = sorted(key for key in keys if key > start)
            return {
                "Contents": [
                    {"Key": key} for key in remaining_keys[:10] if not key.endswith("/")
                ],
                "CommonPrefixes": [
                    {"Prefix": key} for key in remaining_keys[:10] if key.endswith("/")
                ],
                "IsTruncated": len(remaining_keys) > 10,
                "NextContinuationToken": remaining_keys and remaining_keys[:10][-1],
            }

    monkeypatch.setitem(
        name_ranges.PAGER_FACTORIES,
        "file",
        lambda: partial(name_ranges.s3_names, FakeS3Client()),
    )
    return lambda: [line.split(" ", 1) for line in log.read_text().splitlines()]


def simulate_range_listing(names, names_per_range):
    """Simulate listing by key range and return the sorted names and the number of rounds required."""
    listed, ranges, n_rounds = [], [("", None)], 0
    while ranges:
        current_ranges = ranges
        ranges = []
        n_rounds = n_rounds + 1
        for lower, upper in current_ranges:
            in_range = [
                name
                for name in names
                if lower < name and (upper is None or name <= upper)
            ]
            listed += in_range[:names_per_range]
            ranges += (
                name_ranges.split_remaining_range(in_range[:names_per_range], upper)
                if in_range[names_per_range:]
                else []
            )
    return sorted(listed), n_rounds


@settings(deadline=None)
@given(
    st.sets(
        st.tuples(st.text("ab.0試", min_size=1, max_size=4), st.sampled_from(["", "/"]))
    ),
    st.integers(1, 5),
)
def test_ranges_cover_every_name_once(parts, names_per_range):
    names = sorted(map("".join, parts))
    assert simulate_range_listing(names, names_per_range)[0] == names


@pytest.mark.parametrize(
    "name", ["sample_{n}.cif", "eval_gen_FM{digit}_{n:07}.cif", "{hash:032x}.cif"]
)
def test_large_folder_is_listed_in_few_rounds(name):
    names = sorted(
        name.format(n=n, digit=n % 7, hash=random.Random(n).getrandbits(128))
        for n in range(5000)
    )
    listed, n_rounds = simulate_range_listing(names, 50)
    assert listed == names and n_rounds <= 6


def test_large_folder_listing_is_distributed_across_tasks(spark, tmp_path, requests):
    paths = [
        *(f"flat/gen_{i}.cif" for i in range(300)),
        "flat/gen_5/deep.cif",
        "flat/zz/試.cif",
        "top.cif",
    ]
    root = write_tree(tmp_path / "tree", dict.fromkeys([*paths, "flat/gen_7.txt"], ""))
    assert_rows_equal(list_files(spark, root, "*.cif", names_per_range=40), zip(paths))
    assert (
        len({task_id for task_id, folder in requests() if folder == f"{root}/flat/"})
        > 4
    )


def test_gcs_inclusive_start_offset_lists_each_file_once(spark, tmp_path, monkeypatch):
    class FakePage(list):
        def __init__(self, keys):
            super().__init__(
                SimpleNamespace(name=key) for key in keys if not key.endswith("/")
            )
            self.prefixes = tuple(key for key in keys if key.endswith("/"))

    class FakeGcsClient:
        def list_blobs(self, bucket, prefix, delimiter, start_offset):
            keys = [
                prefix,
                *(
                    prefix + entry.name + delimiter * entry.is_dir()
                    for entry in os.scandir(f"/{prefix}")
                ),
            ]
            return SimpleNamespace(
                pages=map(
                    FakePage,
                    batched(sorted(key for key in keys if key >= start_offset), 7),
                )
            )

    monkeypatch.setitem(
        name_ranges.PAGER_FACTORIES,
        "file",
        lambda: partial(name_ranges.gcs_names, FakeGcsClient()),
    )
    paths = [
        *(f"flat/{i}{suffix}" for i in range(40) for suffix in (".cif", "/a.cif")),
        "flat/試.cif",
    ]
    root = write_tree(tmp_path, dict.fromkeys(paths, ""))
    assert_rows_equal(list_files(spark, root, names_per_range=20), zip(paths))


def patch_azure_stream(monkeypatch, walk_blobs):
    service = SimpleNamespace(
        get_container_client=lambda container: SimpleNamespace(walk_blobs=walk_blobs)
    )
    monkeypatch.setitem(
        name_streams.STREAM_FACTORIES,
        "file",
        lambda authority: partial(name_streams.azure_names, service),
    )


def test_azure_listing_includes_empty_files_and_skips_directory_markers(
    spark, tmp_path, monkeypatch
):
    def walk_blobs(prefix, include, delimiter):
        yield SimpleNamespace(name=prefix, metadata=None)
        for entry in os.scandir(f"/{prefix}"):
            metadata = {"hdi_isfolder": "true"} if entry.is_dir() else None
            yield SimpleNamespace(
                name=prefix + entry.name.replace("on_disk", "in_store"),
                metadata=metadata,
            )
            if entry.is_dir():
                yield SimpleNamespace(name=prefix + entry.name + delimiter)

    patch_azure_stream(monkeypatch, walk_blobs)
    paths = ["run/a.cif", "run/a/b.cif", "run/試.cif"]
    root = write_tree(tmp_path, dict.fromkeys([*paths, "on_disk.cif"], ""))
    assert_rows_equal(list_files(spark, root), zip([*paths, "in_store.cif"]))


def test_azure_listing_yields_names_lazily(tmp_path, monkeypatch):
    def walk_blobs(prefix, include, delimiter):
        for i in count():
            assert i < 100
            yield SimpleNamespace(name=f"{prefix}{i}.cif", metadata={})

    patch_azure_stream(monkeypatch, walk_blobs)
    assert list(islice(Folder(f"file:{tmp_path}").children("run"), 2)) == [
        ("run/0.cif", False),
        ("run/1.cif", False),
    ]


def test_run_filter_prunes_folders_of_other_runs(spark, tmp_path, requests):
    root = write_tree(tmp_path / "tree", dict.fromkeys(RUNS, ""))
    listing = list_files(
        spark, root, selection=Selection(["vae"], ["run_20240105_101500"])
    )
    expected = [RUNS[0], RUNS[1], RUNS[4]]
    assert_rows_equal(listing, zip(expected))
    ancestors = {
        folder
        for path in expected
        for folder in Path(root, path).parents
        if folder.is_relative_to(root)
    }
    assert sorted(Path(folder) for _, folder in requests()) == sorted(ancestors)


def test_folder_pruning_keeps_all_selected_files(spark, inputs):
    paths = (
        inputs.table("cif_files")
        .select("path")
        .union(spark.createDataFrame(zip([*RUNS, r"vae\a\cif_b\c.cif"])))
    )
    provenance_rows = collect_records(with_provenance(paths))
    sample_runs = sorted({row.run for row in provenance_rows if row.run})[::2] + ["a"]
    since = datetime(2024, 1, 5, 10, 15)
    until = datetime(2024, 3, 1)
    for selection, is_selected in (
        (
            Selection(sources=["vae", "top.cif"]),
            lambda row: row.source in ("vae", "top.cif"),
        ),
        (Selection(runs=sample_runs), lambda row: row.run in sample_runs),
        (
            Selection(since=since, until=until),
            lambda row: row.run_ts and since <= row.run_ts < until,
        ),
    ):
        selected = [row.path for row in provenance_rows if is_selected(row)]
        assert sorted(
            row.path.replace("\\", "/") for row in selection.apply(paths).collect()
        ) == sorted(selected)
        assert all(
            selection.may_lie_in(str(folder))
            for path in selected
            for folder in Path(path).parents[:-1]
        )
        assert selected and not all(
            selection.may_lie_in(os.path.dirname(path)) for path in RUNS[:-1]
        )


def test_diagnose_reads_logged_files_without_listing_folders(spark, tmp_path, requests):
    root = write_tree(
        tmp_path / "tree",
        {"lm/spoiled.cif": WARNING_LINE, "lm/empty.cif": "", "vae/other.cif": ""},
    )
    missing = [
        "LM/empty.cif",
        "lm/Empty.cif",
        "lm",
        "lm//empty.cif",
        "vae/../lm/empty.cif",
        "lm/empty.cif/x",
        "",
        None,
    ]
    categories = {
        r"lm\spoiled.cif": "crystallm_postprocess_failed",
        "lm/empty.cif": "empty_file",
    }
    categories |= dict.fromkeys(missing, "file_not_found")
    errors = table(
        spark,
        "prediction_errors",
        [make_logged_error(path, detail=path) for path in categories] * 2,
    )
    diagnosis = diagnose_failures(spark, errors, root, str(tmp_path / "out"))
    assert_rows_equal(diagnosis.select("detail", "category"), [*categories.items()] * 2)
    assert requests() == []


def test_names_must_match_exactly_on_case_insensitive_mount(tmp_path, monkeypatch):
    root = write_tree(tmp_path, {"Run/Gen_1.cif": "", "Run/7": ""})
    paths_by_lowercase = {
        str(path).lower(): str(path) for path in [tmp_path, *tmp_path.rglob("*")]
    }
    original_scandir = os.scandir
    monkeypatch.setattr(
        os.path, "lexists", lambda path: path.lower() in paths_by_lowercase
    )
    monkeypatch.setattr(
        os, "scandir", lambda path: original_scandir(paths_by_lowercase[path.lower()])
    )
    paths = ["Run/Gen_1.cif", "Run/7", "run/Gen_1.cif", "Run/gen_1.CIF", "RUN/7"]
    assert Folder(f"file:{root}").exactly_named(paths) == [*paths[:2], None, None, None]


def test_screen_handles_stale_listing(spark, inputs, tmp_path, requests):
    valid_cif = make_cif_text()
    contents = {
        "a/same.cif": valid_cif,
        "a/filled": valid_cif,
        "a/emptied.cif": "",
        "a/latin.cif": b"\xe9",
        "a/new.cif": valid_cif,
    }
    root = write_tree(tmp_path / "tree", contents)
    Path(root, "a/loop.cif").symlink_to("loop.cif")
    sizes = {
        "a/same.cif": len(valid_cif),
        "a/filled": 0,
        "a/emptied.cif": 9,
        "a/latin.cif": 1,
    }
    missing = ["a/gone.cif", "a/SAME.cif", "a", "a/loop.cif"]
    rows = [
        *sizes.items(),
        *((path, 0) for path in missing),
        ("a/same.cif", None),
        (None, 1),
    ]
    listing = spark.createDataFrame(rows, "path string, size_bytes bigint")
    assert_rows_equal(
        screen_listed_files(
            root,
            listing,
            inputs.elements,
            LinearModel({"intercept": 1.5}),
            str(tmp_path / "out"),
        ),
        [
            ("a/same.cif", len(valid_cif), False, None, 1.5, None),
            ("a/filled", len(valid_cif), True, None, 1.5, None),
            ("a/emptied.cif", 0, True, "scan", None, "empty_file"),
            ("a/latin.cif", 1, False, "parse", None, "no_structures_parsed"),
            *((path, None, True, "scan", None, "file_not_found") for path in missing),
        ],
    )
    assert requests() == []
    with pytest.raises(FileNotFoundError):
        FileTree.of(spark, FileTree(f"{root}/mistyped", listing))


def test_commands_accept_listing_and_source_filter(spark, data, tmp_path, requests):
    root = write_tree(
        tmp_path / "tree",
        {"a/1.cif": make_cif_text(), "a/2.cif": "", "a/3.cif": "", "b/4.cif": ""},
    )
    listing_rows = zip(["a/1.cif", "a/2.cif", "a/notes.txt", "b/4.cif"])
    spark.createDataFrame(listing_rows, "path string").write.parquet(
        f"{tmp_path}/listing"
    )
    model_args = [
        "--model-file",
        f"{data.folder}/model_weights.parquet",
        "--model-name",
        "linear_v1",
    ]

    def run_command(name, *options):
        input_args = [
            "--dir",
            root,
            "--listing",
            f"{tmp_path}/listing",
            "--source",
            "a",
        ]
        main([name, *input_args, *options, "--output", f"{tmp_path}/{name}"])
        return OutputFolder(spark, f"{tmp_path}/{name}")

    assert [
        row["path"]
        for row in read_csv_rows(
            Path(run_command("predict", *model_args).current(), "failures")
        )
    ] == ["a/2.cif"]
    assert_rows_equal(
        run_command("resume", *model_args).read("outcomes", "path string"),
        [("a/1.cif",), ("a/2.cif",)],
    )
    write_tree(tmp_path, {"log.csv": "path,error\na/2.cif,\na/3.cif,\nb/4.cif,"})
    diagnosis_path = Path(
        run_command("diagnose", "--errors-csv", f"{tmp_path}/log.csv").current(),
        "diagnosis_detailed",
    )
    assert [row["category"] for row in read_csv_rows(diagnosis_path)] == [
        "empty_file",
        "file_not_found",
    ]
    assert requests() == []
