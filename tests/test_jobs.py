"""End-to-end tests for the batch jobs, mostly run through the CLI."""

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.sql.functions import lit, raise_error

from crystal_screen.cli import main
from crystal_screen.jobs.convert import clean_cif, export_structures
from crystal_screen.jobs.diagnose import diagnose_failures
from crystal_screen.jobs.incremental import PredictionTable, ResumableScoring
from crystal_screen.jobs.pack import pack_cif
from crystal_screen.jobs.predict import predict_cif, write_failures
from crystal_screen.models.linear import LinearModel
from crystal_screen.operators.diagnosis import (
    DIAGNOSIS_COLUMNS,
    POSTPROCESS_FAILED,
    diagnose,
)
from crystal_screen.operators.error_history import group_by_traceback_signature
from crystal_screen.operators.scoring import outcomes
from crystal_screen.operators.validation import with_invalid_reason
from crystal_screen.sources.cif import parse_cif
from crystal_screen.sources.commits import OutputFolder
from crystal_screen.sources.file_tree import read_files
from tests.brute_force.formats import cif_fields
from tests.builders import (
    WARNING_LINE,
    at,
    make_cif_text,
    make_event,
    file,
    make_structure,
    make_xyz_frame,
)
from tests.support import (
    assert_rows_equal,
    read_csv_rows,
    collect_records,
    table,
    write_tree,
)

# Synthetic files: two that can be scored, and one for each failure mode.
FILES = {
    "vae/good.cif": make_cif_text(),
    "lm/warned.cif": WARNING_LINE
    + make_cif_text([("O", 0.1, 0, 0), ("Gd", 0, 0, 0)], symops=["x,y,z", "-x,y,z"]),
    "vae/empty.cif": "",
    "lm/cut.cif": make_cif_text()[:50],
    "lm/spoiled.cif": WARNING_LINE,
    "lm/unknown.cif": make_cif_text([("Qq", 0, 0, 0)]),
    "lm/noble.cif": make_cif_text([("He", 0, 0, 0)]),
}
CATEGORIES = {
    "vae/empty.cif": "empty_file",
    "lm/cut.cif": "no_structures_parsed",
    "lm/spoiled.cif": POSTPROCESS_FAILED,
    "lm/unknown.cif": "other",
    "lm/noble.cif": "other",
}


def make_constant_model(value):
    return LinearModel({"intercept": value})


@pytest.fixture
def tree(tmp_path):
    return write_tree(tmp_path / "cif", FILES)


@pytest.fixture
def files(spark):
    return table(spark, "cif_files", [file(path, text) for path, text in FILES.items()])


@pytest.fixture
def command(spark, tmp_path):
    """Provide a function that runs a CLI command and returns its committed output folder."""

    def run_command(name, *args):
        output = str(tmp_path / name)
        main([name, *map(str, args), "--output", output])
        return Path(OutputFolder(spark, output).current())

    return run_command


@pytest.fixture
def stored_model(data):
    return (
        "--model-file",
        f"{data.folder}/model_weights.parquet",
        "--model-name",
        "linear_v1",
    )


def test_predict_then_diagnose(command, tree, stored_model):
    predict_dir = command("predict", "--cif-dir", tree, *stored_model)
    predictions = read_csv_rows(predict_dir / "predictions")
    assert (
        ",".join(predictions[0])
        == "path,frame,source,formula,n_atoms,has_warning,prediction"
    )
    assert {tuple(row.values())[:-1] for row in predictions} == {
        ("vae/good.cif", "0", "vae", "Fe1 O1", "2", "false"),
        ("lm/warned.cif", "0", "lm", "Gd1 O2", "3", "true"),
    }
    compact = read_csv_rows(predict_dir / "failures")
    debug = read_csv_rows(predict_dir / "failures_debug")
    assert all(
        f"{row['stage']}: failed" in row.pop("traceback").splitlines()[-2]
        for row in debug
    )
    assert debug == compact
    assert {(row["stage"], row["detail"]) for row in compact} == {
        ("scan", "empty_file"),
        ("parse", "bad_cell: c, alpha, beta, gamma"),
        ("parse", "bad_cell: a, b, c, alpha, beta, gamma"),
        ("featurize", "Qq"),
        ("predict", "en_mean en_min en_max en_dev"),
    }

    Path(tree, "lm/noble.cif").unlink()
    diagnose_dir = command(
        "diagnose", "--errors-csv", predict_dir / "failures", "--cif-dir", tree
    )
    categories = {
        row["path"]: row["category"]
        for row in read_csv_rows(diagnose_dir / "diagnosis_detailed")
    }
    assert categories == CATEGORIES | {"lm/noble.cif": "file_not_found"}
    assert [
        row["share"] for row in read_csv_rows(diagnose_dir / "diagnosis_compact.csv")
    ] == ["20.0"] * 5
    assert "Total error rows: **5**" in (diagnose_dir / "error_report.md").read_text()
    assert read_csv_rows(diagnose_dir / "reprocess") == [
        {"path": "lm/spoiled.cif", "source": "lm"}
    ]

    next_run_dir = command("screen", "--dir", f"{tree}/lm", *stored_model)
    compare_dir = command("compare", diagnose_dir.parent, next_run_dir.parent)
    assert {
        row["category"]: row["change"]
        for row in read_csv_rows(compare_dir / "comparison.csv")
    } == {
        **dict.fromkeys(CATEGORIES.values(), "0"),
        "empty_file": "-1",
        "file_not_found": "-1",
    }


def test_diagnose_reads_failure_csv_written_on_windows(command, tree, tmp_path):
    text = '\ufeffpath,frame,stage,error,detail\r\nlm\\cut.cif,0,parse,"no structures, sorry",\r\n'
    write_tree(tmp_path, {"failures.csv": text})
    diagnose_dir = command(
        "diagnose", "--errors-csv", tmp_path / "failures.csv", "--dir", tree
    )
    (row,) = read_csv_rows(diagnose_dir / "diagnosis_detailed")
    assert (row["path"], row["category"], row["detail"]) == (
        "lm/cut.cif",
        "no_structures_parsed",
        "",
    )


def test_diagnosis_of_exported_logs_matches_source_table(spark, inputs, tmp_path):
    log = inputs.table("prediction_errors")
    files = inputs.table("cif_files")
    write_failures(log, str(tmp_path))
    expected = collect_records(
        diagnose(log, files).select("batch_id", *DIAGNOSIS_COLUMNS)
    )
    for name in ("failures", "failures_debug"):
        diagnosis = diagnose_failures(
            spark, str(tmp_path / name), files, str(tmp_path / "out")
        )
        assert_rows_equal(diagnosis.select("batch_id", *DIAGNOSIS_COLUMNS), expected)


def test_diagnose_rejects_unknown_header_and_quarantines_malformed_records(
    command, tree, tmp_path
):
    log = "error,note,frame,path\nno structures,x,0,lm/cut.cif\njunk line\ne,x,one,p\ne,x,0,p,extra\n"
    write_tree(tmp_path, {"log.csv": log, "other.csv": "file,message\na,b\n"})
    diagnose_dir = command(
        "diagnose", "--errors-csv", tmp_path / "log.csv", "--dir", tree
    )
    assert [
        row["category"] for row in read_csv_rows(diagnose_dir / "diagnosis_detailed")
    ] == ["no_structures_parsed"]
    quarantined = [row["record"] for row in read_csv_rows(diagnose_dir / "quarantine")]
    assert quarantined == ["e,x,0,p,extra", "e,x,one,p", "junk line"]
    with pytest.raises(ValueError, match="lacks the columns path, error"):
        command("diagnose", "--errors-csv", tmp_path / "other.csv", "--dir", tree)


def test_failures_identify_invalid_value_and_group_by_signature(spark, inputs):
    texts = [
        "",
        make_cif_text([("Fe", 0, 0, 0), ("O", 0, "0..5", 0)]),
        make_cif_text(symops=["x,y,z", "x,y"]),
    ]
    files = table(
        spark, "cif_files", [file(f"{i}.cif", text) for i, text in enumerate(texts)]
    )
    failures = outcomes(
        parse_cif(files), inputs.elements, inputs.model(), "modified_at"
    )
    assert_rows_equal(
        failures.select("detail"),
        [("empty_file",), ("bad_site: row 2 y",), ("bad_operation: row 2",)],
    )
    signatures = group_by_traceback_signature(
        failures.withColumnRenamed("modified_at", "logged_at")
    )
    assert_rows_equal(
        signatures.select("exception", "function_name"),
        [("empty_file", "scan"), ("bad_site", "parse"), ("bad_operation", "parse")],
    )


def test_truncated_failure_detail_reports_omitted_count(spark, inputs):
    files = table(
        spark, "cif_files", [file("a.cif", make_cif_text([("Fe", "?", "?", "?")] * 3))]
    )
    (failure,) = outcomes(parse_cif(files), inputs.elements, inputs.model()).collect()
    assert failure.detail.endswith("row 2 y, row 2 z and 3 more")


def test_unreadable_file_is_not_marked_empty_or_finished(spark, inputs, tmp_path):
    listing = spark.createDataFrame([("empty.cif",), ("gone.cif",)], "path string")
    files = read_files(listing, write_tree(tmp_path / "cif", {"empty.cif": ""}))
    failures = outcomes(parse_cif(files), inputs.elements, inputs.model()).select(
        "path", "stage", "detail"
    )
    assert_rows_equal(
        failures,
        [("empty.cif", "scan", "empty_file"), ("gone.cif", "scan", "unreadable_file")],
    )
    job = ResumableScoring(spark, str(tmp_path), inputs.elements, inputs.model())
    job.run(files, attempt=1)
    assert_rows_equal(job.finished().select("path"), [("empty.cif",)])


def test_predict_with_pickled_model_and_named_features_then_diagnose_output_folder(
    command, tree, tmp_path
):
    (tmp_path / "four.pkl").write_bytes(
        cloudpickle.dumps(lambda pdf: pdf.to_numpy() @ [1000, 100, 1, 0])
    )
    predict = partial(
        command, "predict", "--dir", tree, "--model-file", tmp_path / "four.pkl"
    )
    for features, message in (
        ([], "takes 4 features"),
        (["--features", "n_atoms,typo"], "Unknown features: typo"),
    ):
        with pytest.raises(ValueError, match=message):
            predict(*features)
    predict_dir = predict("--features", "n_atoms,n_elements,z_max,en_min")
    assert [
        row["prediction"] for row in read_csv_rows(predict_dir / "predictions")
    ] == ["3264.0", "2226.0"]
    inventory_dir = command("inventory", tree).parent
    diagnose_dir = command(
        "diagnose", "--errors-csv", predict_dir.parent, "--files-table", inventory_dir
    )
    assert {
        row["path"]: row["category"]
        for row in read_csv_rows(diagnose_dir / "diagnosis_detailed")
    } == CATEGORIES


def test_faults_are_listed_with_line_numbers(command, tmp_path):
    root = write_tree(
        tmp_path / "cif",
        {"a.cif": make_cif_text([("Fe", 0, 0, 0), ("?", 0, "0..5", 0)])},
    )
    rows = [
        list(row.values())
        for row in read_csv_rows(command("faults", "--dir", root) / "faults")
    ]
    assert rows == [
        ["a.cif", "bad_site", "2", "element", "?", "14"],
        ["a.cif", "bad_site", "2", "y", "0..5", "14"],
    ]


def test_pack_splits_large_folder_in_path_order(spark, tmp_path):
    paths = [f"run/{i:02}.cif" for i in range(25)]
    partial_occupancy = make_cif_text([("Fe", 0, 0, 0, 0.5)]).replace(
        "fract_z", "fract_z _atom_site_occupancy"
    )
    edge_cases = {
        "top.cif": make_cif_text(),
        "ion.cif": make_cif_text([("Fe2+", 0, 0, 0)]),
        "shared.cif": partial_occupancy,
        "empty.cif": "",
    }
    files = table(
        spark,
        "cif_files",
        [
            file(*item)
            for item in (dict.fromkeys(paths, make_cif_text()) | edge_cases).items()
        ],
    )
    expected = [
        (path, f"run/frames_{i // 10:06}.extxyz", i % 10)
        for i, path in enumerate(paths)
    ]
    expected.append(("top.cif", "frames_000000.extxyz", 0))
    assert_rows_equal(
        pack_cif(spark, files, str(tmp_path), frames_per_file=10).drop("text"), expected
    )
    output = OutputFolder(spark, str(tmp_path))
    assert_rows_equal(
        output.read("index", "path string, xyz_path string, frame int"), expected
    )
    skipped = read_csv_rows(Path(output.current(), "skipped"))
    assert [row["reason"] for row in skipped] == [
        "empty_file",
        "bad_element",
        "partial_occupancy",
    ]


def test_xyz_frame_and_converted_cif_have_same_prediction(
    command, stored_model, tmp_path
):
    frame = make_xyz_frame(["Gd 1 2 3", "Co -1 0 0.5"], lattice="0 4 0.5 5 0 0 1 1 6")
    root = write_tree(tmp_path / "xyz", {"run/a.extxyz": frame})
    (xyz_row,) = read_csv_rows(
        command("predict-xyz", "--dir", root, *stored_model) / "predictions"
    )
    cif_dir = command("convert", "--dir", root) / "cif"
    (cif_row,) = read_csv_rows(
        command("predict", "--dir", cif_dir, *stored_model) / "predictions"
    )
    assert float(xyz_row["prediction"]) == pytest.approx(
        float(cif_row["prediction"]), rel=1e-12
    )


def test_incremental_commands_update_existing_output(
    spark, command, files, stored_model, tmp_path
):
    listing = str(tmp_path / "listing")
    feed = str(tmp_path / "feed")
    files.write.parquet(listing)
    table(
        spark, "file_events", [make_event(1, "new.cif", make_cif_text(), at())]
    ).write.parquet(feed)

    def count_rows(folder, name):
        return OutputFolder(spark, str(folder.parent)).read(name, "path string").count()

    for changes, n_merged in ((listing, len(FILES)), (feed, len(FILES) + 1)):
        assert (
            count_rows(command("merge", changes, *stored_model), "outcomes") == n_merged
        )
        assert count_rows(
            command("resume", "--files-table", listing, *stored_model), "outcomes"
        ) == len(FILES)
        assert (
            count_rows(
                command("stream", "predictions", "--feed-dir", feed, *stored_model),
                "predictions",
            )
            == 1
        )


def test_screen_writes_all_outputs_and_overwrites_on_rerun(command, tree, stored_model):
    first_run_dir = command("screen", "--dir", tree, *stored_model)
    detailed = read_csv_rows(first_run_dir / "diagnosis_detailed")
    assert {row["path"]: row["category"] for row in detailed} == CATEGORIES

    rerun_dir = command("screen", "--dir", f"{tree}/vae", *stored_model)
    tables = [
        "predictions",
        "failures",
        "failures_debug",
        "diagnosis_detailed",
        "diagnosis_compact.csv",
    ]
    assert {path.name for path in rerun_dir.glob("[!.]*")} == {
        *tables,
        "error_report.md",
    }
    assert [len(read_csv_rows(rerun_dir / name)) for name in tables] == [1] * 5


def test_folder_and_table_inputs_produce_same_outcomes(
    spark, inputs, tree, files, tmp_path
):
    from_tree, from_table = (
        predict_cif(
            spark, source, inputs.elements, inputs.model(), str(tmp_path / "out")
        )
        for source in (tree, files)
    )
    assert_rows_equal(from_tree, collect_records(from_table))


def test_admit_is_idempotent_and_partitions_by_source(spark, command, tree):
    files_table = command("inventory", tree) / "files"
    command("admit", "--files-table", files_table)
    folder = command("admit", "--files-table", files_table)
    assert {path.name for path in (folder / "structures").glob("*=*")} == {
        "source=lm",
        "source=vae",
    }
    output = OutputFolder(spark, str(folder.parent))
    assert output.read("structures", "path string").count() == 4
    assert_rows_equal(
        output.read("quarantine", "path string, text string"),
        [
            (path, FILES[path])
            for path, category in CATEGORIES.items()
            if category != "other"
        ],
    )


def test_convert_rerun_leaves_no_stale_frames(spark, command, stored_model, tmp_path):
    water = make_xyz_frame(["H 1 0 0", "O 0 0 0", "H -1 0 0"])
    root = write_tree(tmp_path / "xyz", {"run/a.extxyz": water * 3, "run/b.xyz": water})
    assert len(list(command("convert", "--dir", root).rglob("cand_*.cif"))) == 4

    write_tree(tmp_path / "xyz", {"run/a.extxyz": make_xyz_frame(count=3) + water})
    folder = command("convert", "--dir", root)
    cif_paths = sorted(
        path.relative_to(folder).as_posix() for path in folder.rglob("cand_*.cif")
    )
    assert cif_paths == [
        "cif/run/a.extxyz/cif_split/cand_0002.cif",
        "cif/run/b.xyz/cif_split/cand_0001.cif",
    ]
    sites = cif_fields((folder / cif_paths[0]).read_text())["sites"]
    assert [(site["label"], site["x"]) for site in sites] == [
        ("H1", 0.25),
        ("O1", 0),
        ("H2", 0.75),
    ]
    (rejected,) = read_csv_rows(folder / "skipped")
    assert rejected == {"path": "run/a.extxyz", "frame": "0", "reason": "bad_count"}

    with pytest.raises(InterruptedError), OutputFolder(spark, str(folder.parent)).write(
        replace=True
    ) as staging_dir:
        write_tree(Path(staging_dir), {"cif/half.cif": make_cif_text()})
        raise InterruptedError
    for root, prefix in (
        (folder.parent, ""),
        (tmp_path, f"convert/{folder.name}/cif/"),
    ):
        predictions = read_csv_rows(
            command("predict", "--dir", root, *stored_model) / "predictions"
        )
        assert [row["path"] for row in predictions] == [
            prefix + path.removeprefix("cif/") for path in cif_paths
        ]


def test_clean_is_idempotent(spark, inputs, command, tree, tmp_path):
    folder = command("clean", "--dir", tree)
    assert len(read_csv_rows(folder / "skipped")) == 3
    cleaned = {
        p.relative_to(folder / "cif").as_posix(): p.read_text()
        for p in folder.rglob("*.cif")
    }
    assert cleaned["lm/warned.cif"].splitlines()[-3:] == [
        "  Gd  Gd  1  0.00000000  0.00000000  0.00000000  1.00000000",
        "  O  O  1  0.10000000  0.00000000  0.00000000  1.00000000",
        "  O  O  1  0.90000000  0.00000000  0.00000000  1.00000000",
    ]
    recleaned = clean_cif(
        spark, str(folder / "cif"), inputs.elements, str(tmp_path / "again")
    )
    assert_rows_equal(recleaned.select("path", "text"), cleaned.items())
    assert {path: Path(tree, path).read_text() for path in FILES} == FILES


def test_clean_rounds_to_eight_decimals_unless_cell_becomes_invalid(
    spark, inputs, tmp_path
):
    sites = [("Fe", 0.999999997, 0.123456789, 0)]
    rows = [
        file(f"{a}.cif", make_cif_text(sites, (a, 100, 100, 90, 90, 90)))
        for a in (1e-9, 4.123456789)
    ]
    thin_row, normal_row = sorted(
        collect_records(
            clean_cif(
                spark, table(spark, "cif_files", rows), inputs.elements, str(tmp_path)
            )
        )
    )
    assert cif_fields(thin_row.text)["cell"]["a"] == 1e-9
    assert all(
        part in normal_row.text
        for part in (" 4.12345679\n", " 41234.56790000\n", " 0.00000000  0.12345679 ")
    )


def test_task_retries_do_not_drop_or_duplicate_rows(spark, inputs, files, tmp_path):
    def crash_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)

    flaky_files = files.coalesce(2).mapInArrow(crash_on_first_attempt, files.schema)
    for job in (
        partial(clean_cif, spark),
        partial(predict_cif, spark, model=inputs.model()),
    ):
        retried, baseline = (
            job(df, inputs.elements, output_dir=str(tmp_path))
            for df in (flaky_files, files)
        )
        assert_rows_equal(retried, collect_records(baseline))


def test_export_writes_one_file_per_valid_structure(spark, tmp_path):
    archive = with_invalid_reason(
        table(
            spark,
            "structures",
            [make_structure(12_034_567), make_structure(2, cell=None)],
        )
    )
    export_structures(archive, str(tmp_path))
    (path,) = tmp_path.rglob("*.cif")
    assert (
        path.match("cif/12/034/12034567.cif")
        and cif_fields(path.read_text())["declared"]["volume"] == 64
    )


def test_crashed_job_resumes_without_rescoring_files(spark, inputs, tmp_path):
    texts = FILES | {f"more/{i}.cif": make_cif_text() for i in range(40)}
    files = table(spark, "cif_files", [file(*item) for item in texts.items()])
    tree = write_tree(tmp_path / "cif", texts)

    class FailOnSecondBatchModel:
        portions = 0

        def predict(self, features):
            self.portions += 1
            prediction = (
                lit(1.0) if self.portions == 1 else raise_error("lost").cast("double")
            )
            return features.withColumn("prediction", prediction)

    def make_job(model):
        return ResumableScoring(spark, str(tmp_path / "store"), inputs.elements, model)

    with pytest.raises(Exception, match="lost"):
        make_job(FailOnSecondBatchModel()).run(files, attempt=1)
    resumed_job = make_job(make_constant_model(2.0))
    committed_rows = collect_records(resumed_job.finished())
    assert 0 < len(committed_rows) < len(texts)

    assert resumed_job.run(tree, attempt=2) == len(texts) - len(committed_rows)
    assert resumed_job.run(files, attempt=3) == 0
    assert_rows_equal(
        resumed_job.finished().select("path"), [(path,) for path in texts]
    )
    assert_rows_equal(resumed_job.finished().filter("attempt = 1"), committed_rows)


def test_merge_scores_only_changed_files_and_ignores_stale_and_duplicate_events(
    spark, inputs, tmp_path
):
    def make_prediction_table(prediction):
        return PredictionTable(
            spark, str(tmp_path), inputs.elements, make_constant_model(prediction)
        )

    valid_cif = make_cif_text()
    initial_events = [
        make_event(1, "a", None, at(hours=2), "delete"),
        make_event(2, "b", "junk", at()),
    ]
    initial_events += [
        make_event(3, "c", valid_cif, at(days=-10)),
        make_event(4, "d", valid_cif, at(days=-11)),
    ]
    late_events = [
        make_event(5, "a", valid_cif, at(hours=1)),
        make_event(6, "e", valid_cif, at()),
    ]
    make_prediction_table(1.0).load(
        table(spark, "cif_files", [file(path, valid_cif) for path in "abcd"])
    )
    make_prediction_table(2.0).merge(table(spark, "file_events", initial_events))
    make_prediction_table(3.0).merge(
        table(spark, "file_events", initial_events + late_events + late_events)
    )
    assert_rows_equal(
        make_prediction_table(4.0)
        .read()
        .select("path", "event_id", "stage", "prediction"),
        [
            ("b", 2, "parse", None),
            ("c", 3, None, 2.0),
            ("d", None, None, 1.0),
            ("e", 6, None, 3.0),
        ],
    )


@pytest.mark.parametrize("kind", ["ridge", "forest"])
def test_trained_model_scores_folder(command, data, tree, kind):
    model_dir = command("train", kind, "--data-dir", data.folder).parent
    predict_dir = command("predict", "--dir", tree, "--model-file", model_dir)
    assert {row["path"] for row in read_csv_rows(predict_dir / "failures")} == set(
        CATEGORIES
    )
    assert all(
        0 < float(row["prediction"]) < 4
        for row in read_csv_rows(predict_dir / "predictions")
    )


def test_import_logs_loads_failures_as_table(spark, command, tree, stored_model):
    failures_dir = command("predict", "--dir", tree, *stored_model) / "failures"
    imported = spark.read.parquet(
        str(command("import-logs", "--dir", failures_dir) / "failures")
    )
    assert_rows_equal(imported.select("path"), [(path,) for path in CATEGORIES])


def test_export_writes_all_valid_archive_structures(command, data):
    folder = command("export", "--data-dir", data.folder)
    assert {path.stem for path in folder.rglob("*.cif")} == {
        str(s.structure_id) for s in data.valid
    }


def test_named_query_writes_result_to_parquet(spark, command, data):
    folder = command("query", "validate_structures", "--data-dir", data.folder)
    assert spark.read.parquet(str(folder / "result")).count() == len(data.structures)
