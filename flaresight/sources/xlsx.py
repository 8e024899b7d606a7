"""Read cell values from a single sheet of an ``.xlsx`` file. Runs on executors."""

import io
import posixpath
import re
import string
import zipfile
import zlib
from collections.abc import Collection, Iterator
from datetime import datetime, timedelta
from typing import NamedTuple
from xml.etree import ElementTree

# Raised by the standard library for a corrupt archive, malformed XML or a missing part.
UNREADABLE_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Maximum sheet dimensions allowed by the file format.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384
# XML up to this size is parsed in memory, which is much faster than streaming it.
MAX_TREE_BYTES = 4 << 20

# Day 0 of the 1900 and 1904 date systems.
EPOCHS = (datetime(1899, 12, 30), datetime(1904, 1, 1))

_ESCAPES = re.compile("(?:_x[0-9A-Fa-f]{4}_)+")
_LETTER_VALUES = {
    letter: index % 26 + 1 for index, letter in enumerate(string.ascii_letters)
}

Cell = tuple[int, float | None, str | None]


class Sheet(NamedTuple):
    """A sheet's date system and non-blank rows, each as (row number, [(column, number, text)])."""

    datemode: int
    rows: list[tuple[int, list[Cell]]]


def read_sheet(
    content: bytes, sheet_index: int = 0, columns: Collection[int] | None = None
) -> Sheet:
    """Read a sheet by its index in tab order, optionally keeping only ``columns``."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_part = _parts_of_kind(
            _read_relationships(archive, ""), "officeDocument"
        )[0]
        workbook = ElementTree.fromstring(archive.read(workbook_part))
        relationships = _read_relationships(archive, workbook_part)
        tabs = {
            value: relationships[value]
            for tab in workbook.iterfind("{*}sheets/{*}sheet")
            for name, value in tab.items()
            if name.endswith("}id")
        }
        shared_strings = [
            _read_rich_text(item)
            for part in _parts_of_kind(relationships, "sharedStrings")
            for item in _iter_elements(archive, part, "si")
        ]
        uses_1904 = any(
            p.get("date1904") in ("1", "true")
            for p in workbook.iterfind("{*}workbookPr")
        )
        rows = _iter_elements(
            archive, _parts_of_kind(tabs, "worksheet")[sheet_index], "row"
        )
        return Sheet(
            int(uses_1904),
            list(_iter_numbered_rows(rows, shared_strings, columns, EPOCHS[uses_1904])),
        )


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Map each relationship ID of ``part`` to the target's type and archive path."""
    directory, name = posixpath.split(part)
    root = ElementTree.fromstring(
        archive.read(posixpath.join(directory, "_rels", f"{name}.rels"))
    )
    return {
        entry.attrib["Id"]: (
            posixpath.basename(entry.attrib["Type"]),
            posixpath.normpath(
                posixpath.join(directory, entry.attrib["Target"])
            ).lstrip("/"),
        )
        for entry in root
    }


def _parts_of_kind(
    relationships: dict[str, tuple[str, str]], target_kind: str
) -> list[str]:
    return [part for kind, part in relationships.values() if kind == target_kind]


def _iter_elements(
    archive: zipfile.ZipFile, part: str, name: str
) -> Iterator[ElementTree.Element]:
    """Yield a part's ``name`` elements. Large parts are streamed to avoid loading the full tree."""
    if archive.getinfo(part).file_size <= MAX_TREE_BYTES:
        root = ElementTree.fromstring(archive.read(part))
        yield from root.iter(_namespace(root) + name)
        return
    suffix = "}" + name
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _namespace(element: ElementTree.Element) -> str:
    return element.tag[: element.tag.find("}") + 1]


def _read_rich_text(item: ElementTree.Element) -> str:
    """Return a string item's plain text or concatenated runs, excluding phonetic guides."""
    namespace = _namespace(item)
    runs = (item, *item.findall(namespace + "r"))
    return "".join(_unescape(run.findtext(namespace + "t", "")) for run in runs)


def _unescape(text: str) -> str:
    """Decode UTF-16 escapes such as ``_x000D_``, used for characters XML cannot represent."""

    def decode_match(match: re.Match) -> str:
        return bytes.fromhex(re.sub("[_x]", "", match[0])).decode(
            "utf-16-be", "replace"
        )

    return _ESCAPES.sub(decode_match, text)


def _iter_numbered_rows(
    rows: Iterator[ElementTree.Element],
    shared_strings: list[str],
    columns: Collection[int] | None,
    epoch: datetime,
) -> Iterator[tuple[int, list[Cell]]]:
    """Yield (row number, cells) for non-blank rows. Missing addresses default to the next index."""
    row_no = 0
    for row in rows:
        row_no = int(row.get("r", row_no + 1))
        col_no, cells, has_values = -1, [], False
        namespace = _namespace(row)
        for cell in row.findall(namespace + "c"):
            address = cell.get("r")
            col_no = _column_number(address) if address else col_no + 1
            if not (0 < row_no <= MAX_ROWS and 0 <= col_no < MAX_COLUMNS):
                raise ValueError(
                    f"row {row_no}, column {col_no} lies outside the sheet"
                )
            is_selected = columns is None or col_no in columns
            should_parse = is_selected or not has_values
            if should_parse and (
                value := _cell_value(cell, namespace, shared_strings, epoch)
            ):
                has_values = True
                if is_selected:
                    cells.append((col_no, *value))
        if has_values:
            yield row_no, cells


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + _LETTER_VALUES[letter]
    return number - 1


def _iso_to_date_serial(iso: str, epoch: datetime) -> float:
    """Convert an ISO date or time of day to an Excel date serial."""
    iso_datetime = (
        iso if "-" in iso[:5] else f"{epoch:%Y-%m-%d}T{iso.removeprefix('T')}"
    )
    return (
        datetime.fromisoformat(iso_datetime).replace(tzinfo=None) - epoch
    ) / timedelta(days=1)


def _cell_value(
    cell: ElementTree.Element,
    namespace: str,
    shared_strings: list[str],
    epoch: datetime,
) -> tuple[float | None, str | None] | None:
    """Return a cell's (number, text), or None if it is blank, an empty string or an error."""
    cell_type = cell.get("t", "n")
    value = cell.findtext(namespace + "v")
    if cell_type in ("n", "b"):
        return (float(value), None) if value else None
    if cell_type == "d":
        return (_iso_to_date_serial(value, epoch), None) if value else None
    if cell_type == "str" and value:
        value = _unescape(value)
    elif cell_type == "inlineStr":
        value = "".join(map(_read_rich_text, cell.findall(namespace + "is")))
    elif cell_type == "s" and value:
        value = shared_strings[int(value)]
    return (None, value) if value and cell_type != "e" else None
