"""Reading uploaded session workbooks (.xlsx) into the raw sheet-row tables.

Input is a table of files: ``upload_id``, ``workbook`` (the name), ``uploaded_at``
and ``content`` (the bytes). One task reads a workbook with the standard library,
since a workbook is a zip of XML parts, and emits its sheet rows as cell texts by
position. Naming the columns is a plain projection on the JVM: the frame sheet by
position, the survey and norm sheets by their headers. Work grows with the number
of workbooks.

A file counts as damaged if it can't be opened, or any cell of the three sheets can't
be read: a text that isn't there, a time that is no number, a place outside the
sheet. Such a file gives no rows at all, but a reason, and the others are read on.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emoscope.session import materialize
from emoscope.sources.tables import RawTables

FRAMES_SHEET = "Folha1"
SURVEY_SHEET = "inqueritos"
NORMS_SHEET = "OASIS_ref"
SHEETS = (FRAMES_SHEET, SURVEY_SHEET, NORMS_SHEET)

# Frame sheet columns by position: Index, Video Time, Atleta, seven emotions,
# Valence, Arousal.
FRAME_COLUMNS = ["index_cell", "video_time", "athlete", "neutral", "happy", "sad", "angry",
                 "surprised", "scared", "disgusted", "valence", "arousal"]
TIME_POSITION = FRAME_COLUMNS.index("video_time")
# Survey and norm sheets are read by header name.
SURVEY_HEADERS = {"athlete": "Jogadora", "image": "Imagem",
                  "valence_normalized": "Valence normalizado",
                  "arousal_normalized": "Arousal normalizado",
                  "valence_raw": "Valence", "arousal_raw": "Arousal", "comment": "Comentário"}
SURVEY_TYPES = {"image": "int", "valence_normalized": "double", "arousal_normalized": "double",
                "valence_raw": "int", "arousal_raw": "int"}
NORM_HEADERS = {"image_key": "Imagem", "valence_norm": "Valence_OASIS",
                "arousal_norm": "Arousal_OASIS"}
NORM_TYPES = {"valence_norm": "double", "arousal_norm": "double"}

ROWS_PER_BATCH = 5000
_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
#: Columns of a sheet, A to XFD.
_MOST_COLUMNS = 16_384
#: What a broken archive, a broken or missing part, or a cell that makes no sense raises.
_DAMAGE = (zipfile.BadZipFile, zlib.error, EOFError, LookupError, ValueError, TypeError, ArithmeticError,
           ET.ParseError, NotImplementedError, RuntimeError)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]{1,3}(?=[0-9]+$)", ref)
    n = 0
    for ch in letters[0] if letters else "":
        n = n * 26 + (ord(ch) - 64)
    if not 0 < n <= _MOST_COLUMNS:
        raise ValueError(f"no cell {ref!r}")
    return n - 1


def _text(node: ET.Element) -> str:
    """Text of a string item: its own and that of its formatted runs, without reading aids."""
    return "".join(t.text or "" for t in (*node.findall(f"{_MAIN}t"), *node.findall(f"{_MAIN}r/{_MAIN}t")))


def _time_text(fraction: str) -> str:
    """``HH:MM:SS.fff`` of a time cell, which holds a fraction of a day."""
    seconds, ms = divmod(round(float(fraction) * 86_400_000), 1000)
    return f"{seconds // 3600:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d}.{ms:03d}"


class Workbook:
    """An opened workbook. What is wrong with it shows while it is read."""

    def __init__(self, content: bytes | None):
        self._zip = zipfile.ZipFile(io.BytesIO(content or b""))
        self.sheets = self._sheet_paths()
        self._shared = self._shared_strings()

    def _sheet_paths(self) -> dict[str, str]:
        book = ET.fromstring(self._zip.read("xl/workbook.xml"))
        links = ET.fromstring(self._zip.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): posixpath.join("/xl", r.get("Target")) for r in links}
        return {s.get("name"): posixpath.normpath(targets[s.get(_REL)]).lstrip("/")
                for s in book.iter(f"{_MAIN}sheet")}

    def _shared_strings(self) -> list[str]:
        if "xl/sharedStrings.xml" not in self._zip.namelist():
            return []
        return [_text(item) for item in ET.fromstring(self._zip.read("xl/sharedStrings.xml"))]

    def _cell(self, cell: ET.Element) -> tuple[str | None, bool]:
        """A cell's text, None when empty, and whether it is a number."""
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            inline = cell.find(f"{_MAIN}is")
            return (_text(inline) if inline is not None else None) or None, False
        value = cell.findtext(f"{_MAIN}v") or None
        if kind == "s" and value:
            if int(value) < 0:
                raise IndexError(f"no text {value}")
            value = self._shared[int(value)] or None
        return value, kind == "n"

    def rows(self, sheet: str) -> Iterator[tuple[int, list[str | None]]]:
        """(row number, cell texts by position) of a sheet; nothing if the workbook lacks it."""
        if sheet not in self.sheets:
            return
        number = 0
        with self._zip.open(self.sheets[sheet]) as part:
            for _, row in ET.iterparse(part):
                if row.tag != f"{_MAIN}row":
                    continue
                number = int(row.get("r", number + 1))
                cells: list[str | None] = []
                for cell in row.iterfind(f"{_MAIN}c"):
                    at = _column_index(cell.get("r")) if cell.get("r") else len(cells)
                    text, is_number = self._cell(cell)
                    if is_number and text and sheet == FRAMES_SHEET and at == TIME_POSITION:
                        text = _time_text(text)
                    cells.extend([None] * (at + 1 - len(cells)))
                    cells[at] = text
                yield number, cells
                row.clear()


_ROW_SCHEMA = pa.schema([("upload_id", pa.int64()), ("sheet", pa.string()), ("sheet_row", pa.int32()),
                         ("cells", pa.list_(pa.string())), ("header", pa.list_(pa.string()))])


def _read_workbook(upload_id: int, content: bytes | None, sheets: tuple[str, ...]) -> list[pa.RecordBatch]:
    """A row without a sheet that lists the file's sheets in ``header``, and the rows of ``sheets``.

    All known sheets are read, each once, before anything is handed on. A damaged
    file has the reason in ``cells`` of its first row, and no others.
    """
    held: list[dict] = []
    batches: list[pa.RecordBatch] = []
    try:
        book = Workbook(content)
        for sheet in SHEETS:
            header = None
            for number, cells in book.rows(sheet):
                if number == 1:
                    header = None if sheet == FRAMES_SHEET else cells
                elif sheet in sheets:
                    held.append({"upload_id": upload_id, "sheet": sheet, "sheet_row": number,
                                 "cells": cells, "header": header})
                    if len(held) == ROWS_PER_BATCH:
                        batches.append(pa.RecordBatch.from_pylist(held, _ROW_SCHEMA))
                        held = []
        batches.append(pa.RecordBatch.from_pylist(held, _ROW_SCHEMA))
        about = {"upload_id": upload_id, "header": list(book.sheets)}
    except _DAMAGE as e:
        batches, about = [], {"upload_id": upload_id, "cells": [f"{type(e).__name__}: {e}"], "header": []}
    return [pa.RecordBatch.from_pylist([about], _ROW_SCHEMA), *batches]


def _read_files(files: DataFrame, *sheets: str) -> DataFrame:
    """What ``_read_workbook`` gives for every file."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for upload_id, content in zip(batch.column(0), batch.column(1)):
                yield from _read_workbook(upload_id.as_py(), content.as_py(), sheets)

    return files.select("upload_id", "content").mapInArrow(
        each, "upload_id long, sheet string, sheet_row int, cells array<string>, header array<string>")


def sheet_rows(files: DataFrame, *sheets: str) -> DataFrame:
    """The rows below the header row of the named sheets, with their cells and headers."""
    return _read_files(files, *sheets).where("sheet IS NOT NULL")


def _by_name(rows: DataFrame, headers: dict[str, str], types: dict[str, str]) -> DataFrame:
    """Columns by header, and all others in the map ``extra``."""
    def column(name: str, title: str) -> F.Column:
        at = F.array_position("header", title)
        text = F.when(at > 0, F.try_element_at("cells", at.cast("int")))
        if name not in types:
            return text.alias(name)
        return text.try_cast("double").cast(types[name]).alias(name)

    pairs = F.filter(F.arrays_zip("header", "cells"),
                     lambda p: p["cells"].isNotNull() & ~p["header"].isin(*headers.values()))
    extra = F.aggregate(pairs, F.create_map().cast("map<string,string>"), lambda m, p: F.when(
        F.map_contains_key(m, p["header"]), m).otherwise(F.map_concat(m, F.create_map(p["header"], p["cells"]))))
    return rows.where(F.exists("cells", lambda c: c.isNotNull())).select(
        "upload_id", "sheet_row", *[column(n, t) for n, t in headers.items()], extra.alias("extra"))


def face_frames(rows: DataFrame) -> DataFrame:
    """Frame-sheet rows with any of their twelve cells filled, by position, all as text."""
    cells = [F.try_element_at("cells", F.lit(i + 1)).alias(c) for i, c in enumerate(FRAME_COLUMNS)]
    return rows.where(F.col("sheet") == FRAMES_SHEET).select("upload_id", "sheet_row", *cells).dropna(
        "all", subset=FRAME_COLUMNS)


def self_reports(rows: DataFrame) -> DataFrame:
    """Survey-sheet rows; columns that the study doesn't know are kept in ``extra``."""
    return _by_name(rows.where(F.col("sheet") == SURVEY_SHEET), SURVEY_HEADERS, SURVEY_TYPES)


def image_norms(rows: DataFrame) -> DataFrame:
    """Norm-sheet rows; columns that the study doesn't know are kept in ``extra``."""
    return _by_name(rows.where(F.col("sheet") == NORMS_SHEET), NORM_HEADERS, NORM_TYPES)


def _contents(read: DataFrame) -> DataFrame:
    return read.where("sheet IS NULL").select(
        "upload_id", F.col("header").alias("sheets"), F.try_element_at("cells", F.lit(1)).alias("problem"))


def file_contents(files: DataFrame) -> DataFrame:
    """Per file, the sheets it holds and, if it is damaged, why it can't be read (``problem``)."""
    return _contents(_read_files(files))


def study_tables(files: DataFrame, stimulus_windows: DataFrame) -> RawTables:
    """The study's raw tables from workbook files; every file is parsed once.

    Damaged files stay in ``uploads``, so one that replaces an earlier upload
    still does, with no rows of its own; ``uploads.problem`` tells why.
    """
    read = materialize(_read_files(files, *SHEETS))
    uploads = files.select("upload_id", "workbook", "uploaded_at").join(_contents(read), "upload_id")
    return RawTables(uploads, face_frames(read), self_reports(read), image_norms(read), stimulus_windows)


def workbook_folder(spark: SparkSession, root: str) -> DataFrame:
    """The files ``<root>/<upload_id>/<workbook>.xlsx`` as a table of files."""
    found = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(root))
    parts = F.split("path", "/")
    return found.select(F.element_at(parts, -2).cast("long").alias("upload_id"),
                        F.element_at(parts, -1).alias("workbook"),
                        F.col("modificationTime").alias("uploaded_at"), "content")
