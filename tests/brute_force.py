"""Single-machine reference parsers for pages and workbooks, used to verify the Spark jobs."""

import io
import json
import zipfile
from html.parser import HTMLParser
from xml.dom import minidom

import pyarrow.parquet as pq

from flaresight.sources.tables import table_path


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def select_fields(rows, *names: str) -> list[dict]:
    return [{name: row[name] for name in names} for row in rows]


class _PageParser(HTMLParser):
    def __init__(self, html: str) -> None:
        super().__init__()
        self.texts = {"title": [], "script": []}
        self.metas = []
        self.open = None
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "meta":
            self.metas.append(dict(attrs))
        elif tag in self.texts:
            self.open = tag
            self.texts[tag].append("")

    def handle_endtag(self, tag):
        self.open = None

    def handle_data(self, data):
        if self.open:
            self.texts[self.open][-1] += data


def _parse_media(scripts: list[str]) -> dict:
    null_fields = dict.fromkeys(["urllink", "isvideo", "location", "place"])
    data_scripts = [text for text in scripts if text.startswith("window._sharedData")]
    try:
        document = json.loads(data_scripts[0].partition(" = ")[2].removesuffix(";"))
        media = document["entry_data"]["PostPage"][0]["media"]
    except (LookupError, TypeError, ValueError):
        return null_fields
    if not isinstance(media.get("display_src"), str):
        return null_fields
    location = media.get("location")
    name = location.get("name") if isinstance(location, dict) else None
    return {
        "urllink": media["display_src"],
        "isvideo": int(media.get("is_video") is True),
        "location": None if location is None else json.dumps(location, sort_keys=True),
        "place": name if isinstance(name, str) else None,
    }


def read_page(html: str) -> dict:
    page = _PageParser(html)
    title = next(iter(page.texts["title"]), None) or None
    state = "no_title" if title is None else "dead" if "Not" in title else "live"
    properties = [(tag, (tag.get("property") or "").lower()) for tag in page.metas]
    tags = [
        tag
        for tag, name in properties
        if "title" in name and not name.startswith("title")
    ]
    content = tags[-1].get("content") if tags else None
    fields = {"title": title, "state": state, "n_tags": len(tags)}
    fields |= {
        "metadata": content and content.strip(),
        **_parse_media(page.texts["script"]),
    }
    is_complete = fields["metadata"] is not None and fields["urllink"] is not None
    return fields | {
        "complete": is_complete,
        "is_post": is_complete and state == "live",
    }


def read_fetches(data_dir: str) -> list[dict]:
    """Return deduplicated fetches that have HTML, with their parsed fields, oldest first."""
    rows_by_id = {
        row["fetch_id"]: row for row in read_table_rows(data_dir, "post_pages")
    }
    fetches = [
        row | read_page(row["html"])
        for row in rows_by_id.values()
        if row["html"] is not None
    ]
    return sorted(fetches, key=lambda row: (row["fetched_at"], row["fetch_id"]))


def normalize_locations(rows: list[dict]) -> list[dict]:
    """Return the rows with each location serialized as canonical JSON."""

    def normalize_json(text):
        return text and json.dumps(json.loads(text), sort_keys=True)

    return [row | {"location": normalize_json(row["location"])} for row in rows]


def _extract_text(element, tag: str) -> str:
    return "".join(
        text.data for t in element.getElementsByTagName(tag) for text in t.childNodes
    )


def _iter_cells(archive: zipfile.ZipFile):
    def find_elements(part: str, tag: str):
        path = part[1:] if part.startswith("/") else f"xl/{part}"
        return minidom.parseString(archive.read(path)).getElementsByTagName(tag)

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        entry.getAttribute("Id"): entry.getAttribute("Target")
        for entry in relationships
    }
    shared_strings = [
        _extract_text(i, "t")
        for t in targets.values()
        if "trings" in t
        for i in find_elements(t, "si")
    ]
    uses_1904 = find_elements("workbook.xml", "workbookPr")[0].getAttribute(
        "date1904"
    ) in ("1", "true")
    for cell in find_elements(
        targets[find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")], "c"
    ):
        address = cell.getAttribute("r")
        cell_type = cell.getAttribute("t")
        value = _extract_text(cell, "v")
        letters = address.rstrip("0123456789")
        number = float(value) if value and cell_type in ("", "n", "b") else None
        inline_text = value if cell_type == "str" else _extract_text(cell, "t")
        text = shared_strings[int(value)] if cell_type == "s" else inline_text
        if number is not None or text:
            yield {
                "row_no": int(address[len(letters) :]),
                "col_no": sum(
                    (ord(c) - 64) * 26**p for p, c in enumerate(letters[::-1])
                )
                - 1,
                "datemode": int(uses_1904),
                "number_value": number,
                "text_value": text or None,
            }


def read_cells(data_dir: str) -> list[dict]:
    """Return all cells below the header row, each merged with its workbook's fields."""
    return [
        workbook | cell
        for workbook in read_table_rows(data_dir, "workbooks")
        if zipfile.is_zipfile(content := io.BytesIO(workbook["content"]))
        for cell in _iter_cells(zipfile.ZipFile(content))
        if cell["row_no"] > 1
    ]
