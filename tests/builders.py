"""Builders for small test inputs. All names, addresses and text are synthetic."""

import io
import json
import zipfile
from datetime import datetime, timedelta, timezone
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from flaresight.schemas import TABLES
from flaresight.sources.tables import as_arrow_schema, table_path

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def at(year: int = 2015, **offset) -> datetime:
    """Return the UTC timestamp at ``offset`` from the start of ``year``."""
    return datetime(year, 1, 1, tzinfo=timezone.utc) + timedelta(**offset)


def arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, as_arrow_schema(TABLES[table]))


def dataframe(spark, table: str, rows: list[dict]):
    """Build a DataFrame with an input table's schema. Omitted fields are null."""
    return spark.createDataFrame(arrow_table(table, rows))


def write_tables(folder, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        pq.write_table(
            arrow_table(table, tables.get(table, [])), table_path(str(folder), table)
        )
    return str(folder)


def date_serial(day: str) -> float:
    """Convert an ISO date to an Excel date serial in the 1900 date system."""
    return float((datetime.fromisoformat(day) - datetime(1899, 12, 30)).days)


def flare(row_id: int, day: str = "2015-03-12", **fields) -> dict:
    """Build a catalogue row for a strong flare, with ``fields`` overriding the defaults."""
    return {
        "row_id": row_id,
        "flareid": row_id,
        "date_serial": date_serial(day),
        "datemode": 0,
        "dursec": 400.0,
        "peakcpers": 150.0,
        "totalpeakcnts": 50_000.0,
        "lpeakenergy": 12.0,
        "hpeakenergy": 25.0,
        "received_at": at(),
    } | fields


def review(flareid: int | None, **fields) -> dict:
    features = {
        "dursec": 1,
        "peakcpers": 2,
        "totalpeakcnts": 3,
        "lpeakenergy": 4,
        "hpeakenergy": 5,
    }
    return {"flareid": flareid, **features, "label": 1} | fields


def heading(date: str) -> str:
    return f"Photo by Sam {date} at 9:15pm UTC"


def post_json(date: str = "Mar 10, 2015", **fields) -> str:
    defaults = {
        "metadata": heading(date),
        "location": "None",
        "isvideo": 0,
        "urllink": "image-1",
    }
    return json.dumps(defaults | fields)


def post_line(line_id: int, line: str | None, **fields) -> dict:
    return {
        "line_id": line_id,
        "hashtag": "glow",
        "scraped_at": at(),
        "line": line,
    } | fields


def match_json(**fields) -> str:
    defaults = {
        "ftpcs": 1,
        "fdur": 2,
        "fpeakcountps": 3,
        "flenergy": 4,
        "fhenergy": 5,
        "imonth": 6,
    }
    return json.dumps(defaults | fields)


def match_lines(
    lines: list[str | None], written_at: datetime = at(), first: int = 1
) -> list[dict]:
    numbered_lines = enumerate(lines, first)
    return [
        {"line_id": line_id, "written_at": written_at, "line": line}
        for line_id, line in numbered_lines
    ]


def payload(**media) -> str:
    defaults = {
        "display_src": "https://img.example.com/1.jpg",
        "location": None,
        "is_video": False,
    }
    return json.dumps({"entry_data": {"PostPage": [{"media": defaults | media}]}})


def page_html(title: str = "Photo by Sam", date: str = "Mar 10, 2015", **media) -> str:
    return (
        f'<html><head><title>{title}</title><meta property="og:title" content=" {heading(date)} ">'
        f"</head><body><script>window._sharedData = {payload(**media)};</script></body></html>"
    )


def fetch(
    fetch_id: int, url: str, html: str | None, hours: float = 0, status: int = 200
) -> dict:
    response = {"http_status": None if html is None else status, "html": html}
    return {"fetch_id": fetch_id, "url": url, "fetched_at": at(hours=hours), **response}


def link(
    link_id: int, url: str | None, hours: float = 0, hashtag: str | None = "glow"
) -> dict:
    return {
        "link_id": link_id,
        "url": url,
        "hashtag": hashtag,
        "collected_at": at(hours=hours),
    }


def sheet_xml(rows: list[list]) -> str:
    """Render rows of numbers and inline strings as sheet XML, omitting cells that are None."""

    def render_cell(row_no: int, col_no: int, value) -> str:
        address = f"{chr(ord('A') + col_no)}{row_no}"
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{row_no}">{"".join(render_cell(row_no, *entry) for entry in enumerate(row))}</row>'
        for row_no, row in enumerate(rows, start=1)
    )


def xlsx(
    rows: list[list] | str, date1904: str = "0", shared_strings: str = ""
) -> bytes:
    """Build a workbook with a header and ``rows`` in its first tab, stored as ``sheet2.xml``."""
    body = rows if isinstance(rows, str) else sheet_xml([["header"], *rows])

    def render_relationships(*targets: tuple[str, str]) -> str:
        entries = "".join(
            f'<Relationship Id="r{index}" Type="{RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
            for index, (kind, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{PACKAGE_NS}">{entries}</Relationships>'

    def render_worksheet(content: str) -> str:
        return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{content}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "strings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><workbookPr date1904="{date1904}"/>'
            '<sheets><sheet name="List" r:id="r1"/><sheet name="About" r:id="r0"/></sheets>'
            "</workbook>"
        ),
        "xl/worksheets/sheet1.xml": render_worksheet(
            sheet_xml([["about"], ["not the first tab"]])
        ),
        "xl/worksheets/sheet2.xml": render_worksheet(body),
        "xl/strings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def flare_cells(
    flareid, date=42075, dursec=400, peak=150, total=50_000, low=12, high=25
) -> list:
    return [
        flareid,
        date,
        None,
        None,
        None,
        dursec,
        peak,
        total,
        *[None] * 10,
        low,
        high,
    ]


def workbook(
    workbook_id: int, kind: str, content: bytes | None, hours: float = 0
) -> dict:
    metadata = {"workbook_id": workbook_id, "kind": kind, "file_name": f"{kind}.xlsx"}
    return metadata | {"received_at": at(hours=hours), "content": content}
