import pytest
from quotemill.operators.validation import check_lines
from quotemill.settings import SPLIT_BYTES
from quotemill.sources.sheets import read_sheets
from tests.awkward import MALFORMED_LINES
from tests.brute_force import parse_line
from tests.support import HEADER, assert_rows, configured, quote, make_sheet_lines

SMALL_SPLIT_CONF = {SPLIT_BYTES.key: 37}
LINES = [HEADER, *MALFORMED_LINES * 3]


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "deep/er").mkdir(parents=True)
    (tmp_path / "unix.csv").write_bytes("\n".join(LINES).encode())
    (tmp_path / "deep/er/WINDOWS.CSV").write_bytes(
        ("\ufeff" + "\r\n".join(LINES) + "\r\n").encode()
    )
    (tmp_path / "notes.txt").write_text("not\na sheet")
    (tmp_path / "empty.csv").touch()
    return str(tmp_path)


def test_malformed_values_become_null_regardless_of_split_boundaries(spark, folder):
    expected = [parse_line(line) for line in LINES[1:] if line.strip(" ")] * 2
    with configured(spark, SMALL_SPLIT_CONF):
        assert_rows(read_sheets(spark, folder).drop("source_file"), expected)


def test_reader_options_are_forwarded(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        "any;header\nFrisée;Frisée;;;North;2024-03-01;kg;10;10;10".encode("latin-1")
    )
    quotes = read_sheets(spark, str(tmp_path), sep=";", encoding="ISO-8859-1")
    assert_rows(quotes.drop("source_file"), [quote("Frisée")])


def test_directory_listing_error_includes_path(spark, tmp_path):
    with pytest.raises(OSError, match="absent"):
        read_sheets(spark, str(tmp_path / "absent"))


def test_date_validation_accepts_only_time_suffixes(table):
    valid = [" 7:05", "T07:05:09.25Z", " 7:05 PM", "T07:05:09+05:45"]
    invalid = ["TBD", " to 2023-02-09", " 7 sacks", "T"]
    lines = make_sheet_lines(
        1,
        HEADER,
        *(f"Leek,,,,,2023-01-05{suffix},kg,1,1,1" for suffix in valid + invalid),
    )
    assert [
        row.reasons for row in check_lines(table("csv_lines", lines)).collect()
    ] == [""] * 4 + ["bad_date"] * 4


@pytest.mark.parametrize(
    "options",
    [
        {"dateFormat": "MM/yyyy"},
        {"dateFormat": "jj"},
        {"thousandsSep": "."},
        {"encoding": "UTF-16"},
        {"quote": "'"},
    ],
)
def test_unsupported_reader_options_are_rejected(spark, tmp_path, options):
    ((name, value),) = options.items()
    with pytest.raises(Exception, match=f"{name}|{value}"):
        read_sheets(spark, str(tmp_path), **options)
