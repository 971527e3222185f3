"""End-to-end tests for the batch jobs and the CLI."""

import pytest

from basketry import (
    MiningTask,
    mine_text_files,
    mine_wide_csv,
    rows_to_records,
    text_to_records,
    wide_csv_to_text,
)
from basketry.cli import main
from basketry.functions.rendering import ITEMSET_FORMAT
from basketry.jobs.convert import (
    audit_records,
    write_exports_as_text,
    load_rule_files,
    read_records,
)
from basketry.operators.records import RECORD_COLUMNS, RECORD_SCHEMA
from basketry.sources import results
from tests import brute
from tests.compare import assert_rows, read_part_lines, write_lines

WIDE_CSV_LINES = [
    "id,feat_2,feat_10,target",
    "1,3,0.5,toys",
    "2,0,NA,",
    '3,-1,Infinity," a ""b"" "',
    "4,1,1,toys",
]


@pytest.mark.parametrize(
    "settings",
    [
        {"min_support": 0},
        {"mode": "rules"},
        {"mode": "sequences"},
        {"min_confidence": 2},
        {"strategy": "diagonal"},
        {"delimiter": ""},
    ],
    ids=str,
)
def test_invalid_tasks_are_rejected(settings):
    with pytest.raises(ValueError):
        MiningTask(**{"min_support": 0.5, **settings})


def test_rule_files_are_sorted_and_never_overwritten(spark, tmp_path):
    baskets = [brute.canonical(items) for items in brute.random_baskets(15)]
    input_path = write_lines(tmp_path / "baskets.txt", map(" | ".join, baskets))
    task = MiningTask(0.05, "rules", 0.6, delimiter="|")
    result_df = mine_text_files(spark, input_path, task, str(tmp_path / "rules"))
    sorted_rules = sorted(
        brute.rules(baskets, 0.05, 0.6), key=lambda rule: (len(rule[0] + rule[1]), rule)
    )
    expected = [
        f"{','.join(lhs)} -> {','.join(rhs)}\tconfidence={confidence:.6f}\tsupport_count={count}\tsupport={support:.6f}"
        for lhs, rhs, confidence, count, support in sorted_rules
    ]
    with pytest.raises(FileExistsError):
        mine_text_files(spark, input_path, task, str(tmp_path / "rules"))
    assert (
        read_part_lines(tmp_path / "rules")
        == [row.line for row in result_df.collect()]
        == expected
    )


def test_lines_are_sorted_across_part_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    itemset_expr = "slice(array(string(id), 'x', 'y'), 1, int(1 + id % 3)) AS itemset"
    itemsets_df = session.range(300).selectExpr(
        itemset_expr, "1L AS support_count", "1D AS support"
    )
    results.write_lines(itemsets_df, ITEMSET_FORMAT, str(tmp_path / "out"))
    actual = [
        line.split("\t")[0].split(",") for line in read_part_lines(tmp_path / "out")
    ]
    assert len(list(tmp_path.glob("out/part-*"))) > 1
    assert actual == sorted(
        (row.itemset for row in itemsets_df.collect()),
        key=lambda items: (len(items), items),
    )


def test_wide_csv_produces_one_line_per_row(spark, tmp_path):
    input_path = write_lines(tmp_path / "wide.csv", WIDE_CSV_LINES)
    wide_csv_to_text(spark, input_path, str(tmp_path / "labelled"), with_label=True)
    unlabelled_line = "feat_2,feat_10"
    labelled_line = "feat_2,feat_10,target_toys"
    assert read_part_lines(tmp_path / "labelled") == [
        labelled_line,
        "",
        'feat_10,target_ a "b" ',
        labelled_line,
    ]
    itemsets_df = mine_wide_csv(
        spark, input_path, str(tmp_path / "plain"), MiningTask(1)
    )
    assert read_part_lines(tmp_path / "plain") == [
        unlabelled_line,
        "",
        "feat_10",
        unlabelled_line,
    ]
    assert_rows(
        itemsets_df, [(["feat_10"], 3, 1.0, "feat_10\tcount=3\tsupport=1.000000")]
    )


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    write_lines(tmp_path / "in" / "one.csv", ["feat_1,feat_2", "1,0"])
    write_lines(tmp_path / "in" / "two.csv", ["feat_2,feat_1", "1,0"])
    with pytest.raises(Exception, match="CSV header does not conform|FAILED_READ_FILE"):
        wide_csv_to_text(spark, str(tmp_path / "in"), str(tmp_path / "out"))


def test_exports_are_parsed_with_per_file_headers(spark, frame, tmp_path):
    # The malformed lines are synthetic test data.
    header = "target,feat_2,feat_1,target"
    files = {
        "one": [header, "x,1,0.01,y", "", "NA,-3,0.0", "x,1,1,y,1", header],
        "two": [
            "feature_set,feat_9,feat_3",
            "word,007",
            "a, 1,1",
            "a,1e3",
            "a,1\u2028",
            "a,NaN,2",
        ],
    }
    rows = [
        (name, line_no, line)
        for name in files
        for line_no, line in enumerate(files[name], 5)
    ]
    text_path = tmp_path / "text"
    rejects_path = str(tmp_path / "rejects")
    indexed_rows = [(line_id, *row) for line_id, row in enumerate(rows)]
    write_exports_as_text(
        frame(indexed_rows, "line_id int, file_name string, line_no int, value string"),
        str(text_path),
        rejects_path,
    )
    assert sorted(read_part_lines(text_path)) == [
        "",
        "feat_2,feat_1,target_x",
        "feat_3",
        "feat_9",
    ]
    expected = [
        ("x,1,1,y,1", "too_many_fields"),
        *((line, "bad_number") for line in files["two"][2:5]),
    ]
    assert_rows(spark.read.parquet(rejects_path).select("value", "status"), expected)


def test_records_are_overwritten_only_when_requested(spark, tmp_path):
    first_path = write_lines(
        tmp_path / "first.txt", ["b, a,b", "", "   ", " , ,", "\t"]
    )
    second_path = write_lines(tmp_path / "second.txt", ["x|y"])
    output_path = str(tmp_path / "records")
    assert text_to_records(spark, first_path, output_path) == 3
    with pytest.raises(FileExistsError):
        text_to_records(spark, second_path, output_path)
    records_df = spark.read.parquet(output_path)
    assert records_df.dtypes == list(RECORD_COLUMNS.items())
    assert records_df.select("transaction_id").distinct().count() == 3
    assert_rows(
        records_df.drop("transaction_id"),
        [("b, a,b", list("bab"), 3), (" , ,", [], 0), ("\t", ["\t"], 1)],
    )
    assert text_to_records(spark, second_path, output_path, "|", overwrite=True) == 1
    assert_rows(read_records(spark, output_path).select("items"), [(["x", "y"],)])


def test_output_directory_containing_input_is_not_overwritten(spark, tmp_path):
    with pytest.raises(ValueError, match="destroy the input"):
        text_to_records(
            spark,
            write_lines(tmp_path / "baskets.txt", ["a"]),
            str(tmp_path),
            overwrite=True,
        )
    assert (tmp_path / "baskets.txt").exists()


def test_long_format_rows_are_converted_to_records(spark, frame, tmp_path):
    input_df = frame([(1, 9), (1, 10), (1, 9), (2, None)], "receipt int, item int")
    output_path = str(tmp_path / "records")
    assert rows_to_records(input_df, "receipt", output_path) == 1
    with pytest.raises(FileExistsError):
        rows_to_records(input_df, "receipt", output_path)
    assert_rows(read_records(spark, output_path), [(1, "10,9", ["10", "9"], 2)])


def test_audit_quarantines_invalid_records(spark, frame, tmp_path):
    errors = {
        (1, "a", None, 0): "null_items",
        (2, "a", ("a", None), 2): "void_elements",
        (3, "a", ("",), 5): "void_elements",
        (4, "a", ("a",), None): "wrong_count",
        (5, None, (), 0): "wrong_line",
        (6, "a,b", ("b", "a"), 2): "wrong_line",
    }
    records_df = frame(
        [*errors, (6, " a ,,b", ("a", "b"), 2), (7, ",", (), 0)], RECORD_SCHEMA
    )
    assert_rows(
        audit_records(records_df, str(tmp_path / "faulty")), [(8, 1, 2, 1, 2, 2, 1)]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "faulty")),
        [(*record, error) for record, error in errors.items()],
    )
    with pytest.raises(ValueError, match="item_count bigint"):
        audit_records(records_df.drop("item_count"), str(tmp_path / "other"))


def test_rule_lines_are_loaded_verbatim_or_quarantined(spark, tmp_path):
    # The corrupt lines are synthetic test data.
    metrics = "\tconfidence=0.750000\tsupport_count=5000000000\tsupport=0.040000"
    replacements = (("\t", " "), (".", ","), ("0.750000", "nan"), ("=5", "=05"))
    lines_by_status = {
        "blank": ["", " \u3000"],
        "ambiguous": [f"a -> b -> c{metrics}"],
        "bad_items": [
            f"{sides}{metrics}"
            for sides in ("12, -> c", "b,a -> c", " a -> c", " -> c", "a,c -> c")
        ],
        "bad_figures": [
            f"a -> c{metrics}".replace(*replacement)
            for replacement in (("=0.75", "=1.75"), ("5000000000", "0"))
        ],
        "malformed": [
            *(f"a -> c{metrics}".replace(*replacement) for replacement in replacements),
            *(
                f"a -> c{suffix}"
                for suffix in (
                    "",
                    metrics[:-1],
                    f"{metrics} x",
                    f"{metrics}d -> e{metrics}",
                )
            ),
            f"a,c{metrics}",
            "a,c\tcount=3\tsupport=0.250000",
        ],
    }
    rejected_rows = [
        (3, line, status)
        for status in lines_by_status
        for line in lines_by_status[status]
    ]
    valid_line = f"a\tb,c=d -> é{metrics}"
    write_lines(
        tmp_path / "rules" / "batch_id=3" / "part-0",
        [valid_line, *(row[1] for row in rejected_rows)],
    )
    loaded_df = load_rule_files(spark, f"{tmp_path}/rules", f"{tmp_path}/rejects")
    expected_rule = (
        3,
        valid_line,
        "ok",
        ["a\tb", "c=d"],
        ["é"],
        0.75,
        5_000_000_000,
        0.04,
    )
    assert_rows(
        loaded_df, [expected_rule, *((*row, *[None] * 5) for row in rejected_rows)]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/rejects"), rejected_rows)


def test_cli_pipeline_from_csv_to_streaming_rules(spark, tmp_path, capsys):
    text_path = str(tmp_path / "text")
    records_path = str(tmp_path / "records")
    main(["to-text", write_lines(tmp_path / "wide.csv", WIDE_CSV_LINES), text_path])
    main(["to-records", text_path, records_path])
    main(
        ["mine", "itemsets", text_path, "--min-support", "1", "--strategy", "Vertical"]
    )
    threshold_args = ["--min-support", "2", "--min-confidence", "1"]
    main(
        [
            "stream",
            "rules",
            records_path,
            "--format",
            "parquet",
            "--checkpoint",
            str(tmp_path / "checkpoint"),
            *threshold_args,
        ]
    )
    assert capsys.readouterr().out.splitlines() == [
        "feat_10\tcount=3\tsupport=1.000000",
        "# batch 0",
        "feat_2 -> feat_10\tconfidence=1.000000\tsupport_count=2\tsupport=0.666667",
    ]


def test_cli_runs_analysis(spark, frame, tmp_path):
    frame([(1, "a,b"), (2, "b")], "line_id bigint, value string").write.parquet(
        f"{tmp_path}/basket_lines.parquet"
    )
    main(
        ["analyze", "items.frequent_item_ranking", str(tmp_path), f"{tmp_path}/ranking"]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/ranking"), [("b", 2, 1.0, 1), ("a", 1, 0.5, 2)]
    )


@pytest.mark.parametrize(
    ("command", "explanation"),
    [
        ("mine rules in --min-support 0.5", "minimum confidence"),
        ("analyze items.nothing in out", "no analysis"),
    ],
)
def test_cli_reports_invalid_arguments(capsys, command, explanation):
    with pytest.raises(SystemExit):
        main(command.split())
    assert explanation in capsys.readouterr().err
