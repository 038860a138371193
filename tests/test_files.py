"""Tests for bucket, CSV and workbook I/O. All corrupt files are synthetic test data."""

import csv
import io
import pickle
import random
import re
import zipfile
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from pathlib import Path
from unittest.mock import Mock
from xml.etree import ElementTree

import pytest

from tallyhouse.errors import EmptyDataError, UnsupportedFileTypeError
from tallyhouse.functions.columns import create_local_df
from tallyhouse.operators.buckets import sync_bucket
from tallyhouse.operators.exports import (
    get_current_export_path,
    export_table,
    read_export,
)
from tallyhouse.operators.folder_loads import load_csv_folder, load_workbook_folder
from tallyhouse.sources.csv_files import read_csv_records
from tallyhouse.sources.objects import Bucket, Listing, read_objects, write_objects
from tallyhouse.sources.workbooks import PART, header_of, write_workbooks
from tallyhouse.sources.xlsx import read_first_sheet
from tests.support import (
    assert_rows,
    data_dir,
    inject_task_failure,
    plan_of,
    read_sample_rows,
    utc,
)

COUNTS_SCHEMA = "day date, qty int, cost decimal(6,2), remark string"
STOCK_COUNT_SCHEMA = """store_code string, product_guid string, counted_on date, quantity int, unit_cost decimal(15,2),
    remark string"""
EDGE_CASE_TEXTS = [
    " a ",
    'say "hi"',
    "a,b",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "back\\",
    '\\"',
    "NULL",
    "=1+1",
    "#x",
    "склад 📦",
]


def write_test_files(folder: Path, files: dict[str, bytes]) -> Path:
    for key, content in files.items():
        (folder / key).parent.mkdir(parents=True, exist_ok=True)
        (folder / key).write_bytes(content)
    return folder


def read_sample_files(folder: str, suffix: str) -> dict[str, bytes]:
    objects = {
        row["object_key"]: row["content"]
        for row in read_sample_rows(folder, "bucket_objects")
    }
    return {
        key: content
        for key, content in objects.items()
        if key.startswith("inbox/") and key.endswith(suffix)
    }


def list_exported_files(spark, folder: Path, pattern: str) -> list[Path]:
    return list(
        Path(get_current_export_path(spark, folder).removeprefix("file:")).glob(pattern)
    )


def parse_stock_count(cells: dict[str, str]) -> tuple | None:
    """Parse a stock count record in pure Python, returning None if it is invalid."""
    column_names = re.findall(r"(\w+) [a-z]", STOCK_COUNT_SCHEMA)
    store, guid, day, quantity, cost, remark = (
        cells.get(name) or None for name in column_names
    )
    try:
        day, quantity = day and date.fromisoformat(day), quantity and int(quantity)
        return (
            store,
            guid,
            day,
            quantity,
            cost and Decimal(cost).quantize(Decimal("0.01"), ROUND_HALF_UP),
            remark,
        )
    except (ValueError, ArithmeticError):
        return None


def reference_csv_records(files: dict[str, bytes]):
    """Yield each record's object key and typed values using the stdlib CSV reader, or None if it is invalid."""
    for key, content in files.items():
        header, *rows = list(
            filter(
                None, csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
            )
        ) or [[]]
        for row in rows:
            values = len(row) == len(header) and parse_stock_count(
                dict(zip(header, row, strict=True))
            )
            yield (key, *values) if values else None


def reference_workbook_rows(files: dict[str, bytes]):
    """Yield valid rows by parsing the workbook XML directly. Assumes the layout of the sample workbooks."""
    for key, content in files.items():
        if not zipfile.is_zipfile(io.BytesIO(content)):
            continue
        archive, rows_by_number = zipfile.ZipFile(io.BytesIO(content)), {}
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
        rel_id = re.search(r'r:id="(\w+)"', archive.read("xl/workbook.xml").decode())[1]
        sheet = parts[
            "xl/"
            + parts["xl/_rels/workbook.xml.rels"]
            .find(f"*[@Id='{rel_id}']")
            .get("Target")
        ]
        for cell in sheet.iterfind(".//{*}c"):
            text = "".join(cell.itertext())
            if cell.get("t") == "s":
                text = "".join(parts["xl/sharedStrings.xml"][int(text)].itertext())
            elif cell.get("s") == "1":
                text = str(date(1899, 12, 30) + timedelta(int(text)))
            rows_by_number.setdefault(int(cell.get("r")[1:]), {})[
                cell.get("r")[0]
            ] = text
        header = rows_by_number.pop(1)
        for row_number, row in rows_by_number.items():
            if any(row.values()) and (
                values := parse_stock_count(
                    {header[letter]: v for letter, v in row.items()}
                )
            ):
                yield key, row_number, *values


def test_read_objects_matches_literal_prefix_for_any_key_or_size(spark, tmp_path):
    expected = {
        "in/empty": b"",
        "in/_a/.b": b"1",
        "in_old/опись 1%20[x]:y.gz": b"22",
        "inside": b"333",
    }
    expected |= {f"in/many/{i}/deep/file": b"4" for i in range(300)}
    objects_df = create_local_df(
        spark,
        (expected | {"In/a": b"", "out/in": b""}).items(),
        "object_key string, content binary",
    )
    assert write_objects(objects_df, tmp_path) == len(expected) + 2
    assert_rows(
        read_objects(spark, tmp_path, "in"),
        [(key, len(content), content) for key, content in expected.items()],
    )
    assert_rows(read_objects(spark, tmp_path, "in/e"), [("in/empty", 0, b"")])
    assert_rows(read_objects(spark, tmp_path, "absent/"), [])


def test_write_objects_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="outside its bucket"):
        write_objects(
            create_local_df(
                spark, [("../x", b"")], "object_key string, content binary"
            ),
            tmp_path / "bucket",
        )


def test_every_csv_record_is_loaded_or_quarantined(table, tmp_path):
    files = {
        "in/a.csv": b'\xef\xbb\xbf"qty",day,bin,remark\r\n1,2024-05-01,x," a,""b""\r\nc\\"\r\n\r\n,,,NULL\r\n,,,\r\n',
        "in/b.csv": b'\ncost,qty\n1.500,2\n1.501,many\n3\n1,2,3\n"",7',
        "in/c.csv": b'qty,remark\n1,\xff\n2,5" nail\n3,"cut off\n4,x\n',
        "in/empty.csv": b"",
        "in/header.csv": b"qty,day\n",
        "in/d.CSV": b"qty\n1\n",
        "in_old/e.csv": b"qty\n1\n",
    }
    folder = write_test_files(tmp_path / "bucket", files)
    for _ in range(2):
        assert load_csv_folder(
            folder, "in/", COUNTS_SCHEMA, table("good"), table("bad")
        ) == (6, 5, 1)
    expected_loaded = [
        ("in/a.csv", date(2024, 5, 1), 1, None, ' a,"b"\r\nc\\'),
        ("in/a.csv", None, None, None, "NULL"),
        ("in/a.csv", None, None, None, None),
        ("in/b.csv", None, 2, Decimal("1.50"), None),
        ("in/b.csv", None, 7, None, None),
        ("in/c.csv", None, 2, None, '5" nail'),
    ]
    expected_quarantined = [
        (
            "in/b.csv",
            'bad values: {"qty":"many","cost":"1.501"}',
            '[null,"many","1.501",null]',
        ),
        ("in/b.csv", "1 fields instead of 2", "3"),
        ("in/b.csv", "3 fields instead of 2", "1,2,3"),
        ("in/c.csv", "not UTF-8", "1,\\xff\n"),
        ("in/c.csv", "quoted field is not closed", '3,"cut off\n4,x\n'),
        ("in/d.CSV", "unsupported file type", None),
    ]
    assert_rows(table("good").read(), expected_loaded)
    assert_rows(table("bad").read().drop("sheet_row"), expected_quarantined)


def test_incremental_load_appends_only_new_files_without_duplicating_rejects(
    table, tmp_path
):
    batches = [
        {"a.csv": b"n\n1\nx\n", "all bad.csv": b"n\nx\n", "note.txt": b""},
        {"b.csv": b"n\n2\n3\ny\n"},
        {},
    ]
    reports = [
        load_csv_folder(
            write_test_files(tmp_path / "in", files),
            "",
            "n int",
            table("good"),
            table("bad"),
            only_new=True,
        )
        for files in batches
    ]
    assert reports == [(1, 2, 1), (2, 1, 0), (0, 0, 0)]
    assert_rows(table("good").read(), [("a.csv", 1), ("b.csv", 2), ("b.csv", 3)])
    assert table("bad").read().count() == 4


@pytest.mark.parametrize("piece_bytes", [5, 64, 1000])
def test_large_csv_files_are_split_on_record_boundaries(spark, tmp_path, piece_bytes):
    rng = random.Random(piece_bytes)
    fields = [
        "plain",
        '5" nail',
        '"a\nb"',
        '"""\n"""',
        '",\n""x"",y\n"',
        '"' + "line\n" * 40 + '"',
        "ё",
    ]
    records = (
        f"{rng.choice(fields)},{rng.choice(fields)}" + rng.choice(["\n", "\r\n"])
        for _ in range(120)
    )
    text = '"first\nname",b\n' + "".join(records)
    listing = Listing(
        spark, write_test_files(tmp_path, {"big.csv": text.encode("utf-8-sig")})
    )
    records_df = read_csv_records(listing, ["first\nname", "b"], piece_bytes)
    assert_rows(
        records_df.select("cells"),
        [(record,) for record in csv.reader(io.StringIO(text, newline=""))][1:],
    )
    assert records_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_sample_csv_load_matches_stdlib_reader(table, tmp_path):
    files = read_sample_files(data_dir(), ".csv")
    report = load_csv_folder(
        write_test_files(tmp_path / "bucket", files),
        "inbox/",
        STOCK_COUNT_SCHEMA,
        table("good"),
        table("bad"),
    )
    expected = list(reference_csv_records(files))
    assert_rows(table("good").read(), filter(None, expected))
    assert report.bad_records == expected.count(None) > 0


def test_inferred_schema_fits_all_values_across_files(table, tmp_path):
    files = {
        "a.csv": b"n,big,cost,day,zip,flag,blank\n1,1,1,2024-05-01,00965,true,\n-2,12345678901,,,10115,FALSE,\n",
        "b.csv": b"cost,n,N,at,ratio,mixed\n10.25,3,x,2024-05-01T10:00:00Z,1e-3,1\n3.5,,y,,2,2024-05-01\n",
    }
    assert load_csv_folder(
        write_test_files(tmp_path / "bucket", files),
        "",
        None,
        table("good"),
        table("bad"),
    ) == (4, 0, 0)
    assert dict(table("good").read().dtypes) == {
        **dict.fromkeys(
            ["object_key", "zip", "blank", "N_", "mixed", "unconverted"], "string"
        ),
        **{"n": "int", "big": "bigint", "cost": "decimal(4,2)", "ratio": "double"},
        **{"day": "date", "at": "timestamp", "flag": "boolean"},
    }


def test_rare_invalid_value_is_preserved_and_forces_string_type_unless_min_share_is_lowered(
    table, tmp_path
):
    folder = write_test_files(
        tmp_path / "bucket",
        {"a.csv": b"qty,zip\n" + b"7,10115\n" * 99 + b"many,00965\n"},
    )
    load_csv_folder(folder, "", None, table("good"), table("bad"))
    assert_rows(
        table("good").read(),
        [("a.csv", "7", "10115", None)] * 99 + [("a.csv", "many", "00965", None)],
    )
    load_csv_folder(folder, "", None, table("good"), table("bad"), min_share=0.95)
    expected = [("a.csv", 7, "10115", None)] * 99 + [
        ("a.csv", None, "00965", '{"qty":"many"}')
    ]
    assert_rows(table("good").read(), expected)


def test_csv_export_round_trips_and_is_readable_by_stdlib_reader(spark, tmp_path):
    timestamp = utc("2024-03-10 02:30:00.000123")
    rows = [
        (text, Decimal("1.10"), timestamp) for text in [*EDGE_CASE_TEXTS, "x" * 50_000]
    ] + [(None, None, None)] * 2
    df = create_local_df(spark, rows, "note string, price decimal(15,2), at timestamp")
    export_table(df.limit(1), tmp_path, "csv")
    export_table(df, tmp_path, "csv")
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        export_table(inject_task_failure(df), tmp_path, "csv")
    with pytest.raises(UnsupportedFileTypeError):
        export_table(df, tmp_path, "xls")
    assert_rows(read_export(spark, tmp_path), rows)
    buffers = (
        io.StringIO(file.read_bytes().decode(), newline="")
        for file in list_exported_files(spark, tmp_path, "*.csv")
    )
    notes = [
        record["note"]
        for buffer in buffers
        for record in csv.DictReader(buffer, strict=True)
    ]
    assert sorted(notes) == sorted(note or "" for note, *_ in rows)


@pytest.mark.parametrize("file_type", ["csv", "xlsx"])
def test_export_round_trips_special_characters(spark, tmp_path, file_type):
    tokens = [*"a ,\"\\'#\t\r\n\0\x1f\x85\u2028\ufeff\uffff<&_📦", "_x0041_", "]]>"]
    texts = [
        "".join(parts)
        for length in (1, 2, 3)
        for parts in product(tokens, repeat=length)
    ]
    rows = [(text, text) for text in texts]
    export_table(
        create_local_df(spark, rows, "first string, last string"), tmp_path, file_type
    )
    assert_rows(read_export(spark, tmp_path), rows)


def test_workbook_export_partitions_by_group_and_rolls_over_at_max_rows(
    spark, tmp_path, many_tasks
):
    texts = [*EDGE_CASE_TEXTS, "<&>", "_x000D_", "_x0041\x01", "\x00\x1b"]
    timestamp = utc("2024-03-10 02:30:01.5")
    rows = [
        ("WEB", text, Decimal("1234567890123.45"), date(2024, 2, 29), None, None, 2**62)
        for text in texts
    ]
    rows += [
        (store, None, None, date(1900, 2, 28), timestamp, True, 0)
        for store in ("web", "a/b", "")
    ]
    rows += [
        (None,) * 7,
        ("None", None, Decimal(0), date(1850, 1, 1), None, False, None),
    ]
    schema = "store string, note string, price decimal(15,2), day date, at timestamp, flag boolean, n bigint"
    export_table(
        create_local_df(spark, rows, schema), tmp_path, "xlsx", ["store"], max_rows=6
    )
    assert_rows(read_export(spark, tmp_path), rows)
    files = list_exported_files(spark, tmp_path, "*.xlsx")
    sheets = [
        ElementTree.fromstring(zipfile.ZipFile(file).read("xl/worksheets/sheet1.xml"))
        for file in files
    ]
    assert sorted(len(sheet.findall(".//{*}row")) - 1 for sheet in sheets) == [
        1,
        1,
        1,
        1,
        1,
        4,
        6,
        6,
    ]
    cells = [
        cell
        for sheet in sheets
        for cell in sheet.iterfind(".//{*}c")
        if cell.get("r")[1:] != "1"
    ]
    cell_formats = {
        (cell.get("r")[0], cell.get("t"), cell.get("s"))
        for cell in cells
        if cell.get("r") < "D"
    }
    assert cell_formats == {
        ("A", "inlineStr", None),
        ("B", None, None),
        ("C", None, "1"),
    }
    files[0].write_bytes(b"damaged")
    with pytest.raises(Exception, match="unreadable workbook"):
        read_export(spark, tmp_path).collect()


def workbook(rows_xml: str, properties_xml: str = "") -> bytes:
    """Build a workbook mimicking third-party writers: shared strings, rich text and the first sheet in sheet2.xml."""
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    parts = {
        "_rels/.rels": '<R><L Id="1" Type="x/officeDocument" Target="/xl/workbook.xml"/></R>',
        "xl/_rels/workbook.xml.rels": """<R><L Id="b" Type="x/worksheet" Target="worksheets/sheet2.xml"/>
            <L Id="a" Type="x/worksheet" Target="worksheets/sheet1.xml"/>
            <L Id="c" Type="x/styles" Target="styles.xml"/><L Id="d" Type="x/sharedStrings" Target="s.xml"/></R>""",
        "xl/workbook.xml": f"""<workbook {xmlns} xmlns:r="links">{properties_xml}
            <sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>""",
        "xl/styles.xml": f"""<styleSheet {xmlns}><numFmts><numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/>
            <numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>
            <cellXfs><xf/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>""",
        "xl/s.xml": f"""<sst {xmlns}><si><t>cost</t></si><si><r><t>q</t></r><r><t>ty</t></r><rPh><t>!</t></rPh></si>
            <si><t>day</t></si></sst>""",
        "xl/worksheets/sheet1.xml": "<draft/>",
        "xl/worksheets/sheet2.xml": f"""<worksheet {xmlns}><sheetData><row r="1"><c t="s"><v>0</v></c>
            <c t="s"><v>1</v></c><c r="AB1" t="s"><v>2</v></c></row>{rows_xml}</sheetData></worksheet>""",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def test_invalid_rows_and_corrupt_workbooks_are_quarantined(table, tmp_path):
    valid_row = '<row r="2"><c><v>1.005</v></c><c s="2"><v>3.0</v></c><c r="AB2" s="1"><v>45413.75</v></c></row>'
    other_rows = """<row r="3"><c r="A3"/></row><row r="5"><c r="B5"><v>2.5</v></c></row>
        <row><c r="AB6"><v>45413</v></c></row><row><c r="AB7" t="str"><f>A1</f><v>2024-05-02</v></c></row>"""
    files = {
        "a.xlsx": workbook(valid_row + other_rows),
        "cut.xlsx": workbook(valid_row)[:300],
        "half.xlsx": workbook(valid_row + "<row><c>"),
        "empty.xlsx": b"",
    }
    assert load_workbook_folder(
        write_test_files(tmp_path / "in", files),
        "",
        COUNTS_SCHEMA,
        table("good"),
        table("bad"),
    ) == (2, 5, 0)
    expected_loaded = [
        (2, date(2024, 5, 1), 3, Decimal("1.01"), None),
        (7, date(2024, 5, 2), None, None, None),
    ]
    expected_quarantined = [
        ("a.xlsx", 5),
        ("a.xlsx", 6),
        ("cut.xlsx", None),
        ("half.xlsx", None),
        ("empty.xlsx", None),
    ]
    assert_rows(table("good").read(), [("a.xlsx", *row) for row in expected_loaded])
    assert_rows(
        table("bad").read().select("object_key", "sheet_row"), expected_quarantined
    )


def test_workbook_load_infers_schema(spark, table, tmp_path):
    rows = [
        (date(2024, 5, 1), 3, Decimal("1234.50"), "a"),
        (None, -4, Decimal("0.25"), None),
    ]
    folder = export_table(
        create_local_df(spark, rows, COUNTS_SCHEMA), tmp_path / "out", "xlsx"
    )
    load_workbook_folder(folder, "", None, table("good"), table("bad"))
    assert_rows(
        table("good").read().drop("object_key"),
        [(row_number, *row, None) for row_number, row in enumerate(rows, 2)],
    )
    with pytest.raises(EmptyDataError):
        load_csv_folder(folder, "", None, table("good"), table("bad"))


def test_read_first_sheet_supports_1904_date_system():
    content = workbook('<row><c s="1"><v>1</v></c></row>', '<workbookPr date1904="1"/>')
    assert list(read_first_sheet(io.BytesIO(content)))[1] == (
        2,
        {0: datetime(1904, 1, 2)},
    )


def test_sample_workbook_load_matches_reference_xml_parser(table, tmp_path):
    files = read_sample_files(data_dir(), ".xlsx")
    report = load_workbook_folder(
        write_test_files(tmp_path / "in", files),
        "inbox/",
        STOCK_COUNT_SCHEMA,
        table("good"),
        table("bad"),
    )
    assert report.loaded_rows
    assert_rows(table("good").read(), reference_workbook_rows(files))


def test_csv_load_preserves_bare_carriage_returns_and_renames_duplicate_headers(
    table, tmp_path
):
    files = {
        "a.csv": b'id,amount,amount,amount_2\r\n1,10,20,hello\rworld\r\n2,11,21,a\r"b\n3\r4\n'
    }
    assert load_csv_folder(
        write_test_files(tmp_path / "in", files), "", None, table("good"), table("bad")
    ) == (2, 1, 0)
    loaded_df = table("good").read().select("id", "amount", "amount_3", "amount_2")
    assert_rows(loaded_df, [(1, 10, 20, "hello\rworld"), (2, 11, 21, 'a\r"b')])
    assert_rows(table("bad").read().select("raw_text"), [("3\r4",)])


def test_data_after_unclosed_quote_is_rejected_in_chunks(spark, tmp_path):
    malformed_tail = b'2,"open\n' + b"3,c\n" * 200
    records_df = read_csv_records(
        Listing(
            spark, write_test_files(tmp_path, {"a.csv": b"n,t\n1,a\n" + malformed_tail})
        ),
        ["n"],
        piece_bytes=64,
    )
    assert_rows(records_df.filter("problem IS NULL").select("cells"), [(["1"],)])
    chunks = [
        row.raw_text
        for row in records_df.filter("problem = 'quoted field is not closed'").collect()
    ]
    assert (
        sum(map(len, chunks)) == len(malformed_tail) and max(map(len, chunks)) <= 2 * 64
    )


@pytest.mark.parametrize(
    ("kind", "values"),
    [("string", ["a", None, "", " ", "b"]), ("int", [1, None, None])],
)
def test_single_column_export_preserves_empty_rows(spark, tmp_path, kind, values):
    export_table(
        create_local_df(spark, zip(values), f"only {kind}").coalesce(1), tmp_path, "csv"
    )
    assert_rows(read_export(spark, tmp_path), [(value or None,) for value in values])
    (file,) = list_exported_files(spark, tmp_path, "*.csv")
    assert list(csv.reader(io.StringIO(file.read_text()))) == [
        ["only"],
        *([str(value or "")] for value in values),
    ]


def test_workbook_load_tolerates_bit_flips(table, tmp_path):
    valid_xlsx = workbook('<row r="2"><c><v>1</v></c></row>')
    rng = random.Random(0)
    files = {
        "sound.xlsx": valid_xlsx,
        "bzip2.xlsx": re.sub(rb"(?s)(?<=PK\x01\x02.{6})\x00", b"\x0c", valid_xlsx),
    }
    for offset in range(len(valid_xlsx)):
        files[f"{offset}.xlsx"] = (
            valid_xlsx[:offset]
            + bytes([valid_xlsx[offset] ^ 1 << rng.randrange(8)])
            + valid_xlsx[offset + 1 :]
        )
    load_workbook_folder(
        write_test_files(tmp_path / "in", files), "", None, table("good"), table("bad")
    )
    assert table("good").read().filter("object_key = 'sound.xlsx'").count() == 1
    assert table("bad").read().filter("object_key = 'bzip2.xlsx'").count() == 1
    with pytest.raises(OSError, match="unreachable"):
        header_of(Mock(**{"read.side_effect": OSError("the store is unreachable")}))


def test_write_workbooks_streams_rows_sorted_by_spark(spark, tmp_path):
    plan = plan_of(
        write_workbooks(
            spark.range(5).selectExpr("id", f"id % 2 AS {PART}"), str(tmp_path), []
        )
    )
    assert "Sort" in plan and "MapInArrow" in plan and "FlatMapGroups" not in plan


def test_deep_subdirectory_tree_is_listed_in_parallel(spark, tmp_path):
    keys = [
        "few/file",
        *(f"one/sub/{a}/{b}/file" for a in range(30) for b in range(10)),
    ]
    files_df = Listing(
        spark, write_test_files(tmp_path, dict.fromkeys(keys, b"x"))
    ).files
    assert_rows(files_df, [(key, 1) for key in keys])
    assert sum(map(bool, files_df.rdd.glom().collect())) > 2


def test_s3_endpoint_and_credentials_propagate_from_session_to_tasks(spark):
    # The endpoints and credentials are fake; no connection is made.
    session = spark.newSession()
    settings = {
        "endpoint": "general.invalid:9000",
        "access.key": "made",
        "secret.key": "up",
        "endpoint.region": "here",
    }
    settings |= {
        "bucket.own.endpoint": "own.invalid",
        "bucket.own.connection.ssl.enabled": "false",
    }
    for name, value in settings.items():
        session.conf.set(f"fs.s3a.{name}", value)
    for bucket, endpoint, scheme in (
        ("any", "general.invalid:9000", "https"),
        ("own", "own.invalid", "http"),
    ):
        client, path = pickle.loads(
            pickle.dumps(Bucket.at(session, f"s3a://{bucket}/in/"))
        )._locate("a.csv")
        (options,) = client.__reduce__()[1]
        actual_options = [
            options[name]
            for name in ("endpoint_override", "scheme", "access_key", "secret_key")
        ]
        assert (path, actual_options) == (
            f"{bucket}/in/a.csv",
            [endpoint, scheme, "made", "up"],
        )


def test_sync_writes_only_new_and_changed_objects(spark, tmp_path):
    source_files = {
        "d/new ё": b"",
        "d/same": b"1",
        "d/e/edited": b"ab",
        "d/grown": b"abc",
        "elsewhere": b"x",
    }
    target_files = {
        "d/same": b"1",
        "d/e/edited": b"aa",
        "d/grown": b"ab",
        "d/old": b"o",
        f"d/.{'0' * 32}.draft": b"half",
    }
    source = write_test_files(tmp_path / "source", source_files)
    target = write_test_files(tmp_path / "target", target_files)
    original_inode = (target / "d/same").stat().st_ino
    actions = {
        "d/new ё": "added",
        "d/same": "unchanged",
        "d/e/edited": "replaced",
        "d/grown": "replaced",
    }
    assert_rows(
        sync_bucket(spark, source, target, "d/"),
        [*actions.items(), ("d/old", "target_only")],
    )
    assert (
        all((target / key).read_bytes() == source_files[key] for key in actions)
        and not (target / "elsewhere").exists()
    )
    assert (target / "d/same").stat().st_ino == original_inode
    resync_df = sync_bucket(spark, Bucket(f"file:{source}"), target, "d/")
    assert_rows(
        resync_df, [*((key, "unchanged") for key in actions), ("d/old", "target_only")]
    )


def test_null_markers_do_not_force_string_type(table, tmp_path):
    folder = write_test_files(
        tmp_path / "in", {"a.csv": b"n,day,country\n1,N/A,NA\nNULL,2024-05-01,DE\n"}
    )
    load_csv_folder(folder, "", None, table(), table("bad"))
    assert_rows(
        table().read().drop("object_key"),
        [(1, None, "NA", None), (None, date(2024, 5, 1), "DE", None)],
    )
