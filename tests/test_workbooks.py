"""Reading workbooks, from small hand-built files to the comparison (contents made up)."""

import io
import zipfile

from emoscope.operators import compare
from emoscope.plans.study import Study
from emoscope.sources import workbooks
from oracle import assert_same_rows
from study_tables import golden_tables

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
FRAME_TITLES = [f"title {i}" for i in range(12)]


def cell(at: int, row: int, value) -> str:
    ref = f"{chr(65 + at)}{row}"
    if value is None:
        return ""
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'


def sheet(rows: dict[int, list]) -> str:
    body = "".join(f'<row r="{n}">{"".join(cell(i, n, v) for i, v in enumerate(cells))}</row>'
                   for n, cells in sorted(rows.items()))
    return f"<worksheet {MAIN}><sheetData>{body}</sheetData></worksheet>"


def workbook(sheets: dict[str, str], shared: str = "") -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("xl/workbook.xml", f"<workbook {MAIN} {REL}><sheets>" + "".join(
            f'<sheet name="{n}" sheetId="{i}" r:id="r{i}"/>' for i, n in enumerate(sheets)) + "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels", "<Relationships>" + "".join(
            f'<Relationship Id="r{i}" Target="{"/xl/" if i % 2 else ""}worksheets/s{i}.xml"/>'
            for i in range(len(sheets))) + "</Relationships>")
        if shared:
            zf.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{shared}</sst>")
        for i, xml in enumerate(sheets.values()):
            zf.writestr(f"xl/worksheets/s{i}.xml", xml)
    return buf.getvalue()


def files(spark, *rows):
    return spark.createDataFrame(
        [(i, name, None, content) for i, name, content in rows],
        "upload_id long, workbook string, uploaded_at timestamp_ntz, content binary")


def test_cells_by_position_time_cells_and_empty_rows(spark):
    xml = (f'<worksheet {MAIN}><sheetData><row r="1"><c r="A1" t="s"><v>0</v></c></row>'
           '<row r="3"><c r="B3" s="1"><v>0.0000699074</v></c><c r="C3" t="s"><v>1</v></c>'
           '<c r="D3"><v>0.610000</v></c><c r="E3" t="str"><v>FIT_FAILED</v></c></row>'
           '<row r="4"><c r="A4"/><c r="N4"><v>7</v></c></row></sheetData></worksheet>')
    shared = "<si><t>Index</t></si><si><r><t>Zé </t></r><r><t>Ana </t></r><rPh><t>aid</t></rPh></si>"
    book = workbook({"Extra": sheet({}), "Folha1": xml}, shared)
    rows = workbooks.face_frames(workbooks.sheet_rows(files(spark, (1, "a", book)), "Folha1")).collect()
    assert [tuple(r)[:8] for r in rows] == [
        (1, 3, None, "00:00:06.040", "Zé Ana ", "0.610000", "FIT_FAILED", None)]


def test_damaged_files_give_no_rows_and_a_reason(spark):
    good = workbook({"Folha1": sheet({2: [1, "00:00:01.0", "Ana"]})})
    broken_xml = workbook({"Folha1": sheet({2: [1, "00:00:01.0", "Ana"]}), "inqueritos": "<worksheet><row>"})
    table = files(spark, (1, "a", good), (2, "b", good[:-40]), (3, "c", broken_xml), (4, "d", b""), (5, "e", None))
    rows = workbooks.sheet_rows(table, *workbooks.SHEETS).collect()
    assert [r.upload_id for r in rows] == [1]
    problems = {r.upload_id: r.problem for r in workbooks.file_contents(table).collect()}
    assert problems.pop(1) is None and all(problems.values()) and len(problems) == 4


def test_unreadable_cells_spoil_their_file_only(spark):
    """Each of these made-up files has many good frames and one cell that makes no sense."""
    frames = {n: [1, "00:00:01.0", "Ana"] for n in range(2, 40)}
    cells = {"text that isn't there": '<c r="C3" t="s"><v>9</v></c>', "text before the first": '<c r="C3" t="s"><v>-1</v></c>',
             "text number": '<c r="C3" t="s"><v>x</v></c>', "time": '<c r="B3"><v>noon</v></c>',
             "endless time": '<c r="B3"><v>1e999</v></c>', "place": '<c r="3C"><v>1</v></c>',
             "far column": '<c r="ZZZZZZ3"><v>1</v></c>'}
    good = sheet(frames)
    books = [workbook({"Folha1": good.replace("</sheetData>", f'<row r="40">{c}</row></sheetData>')}, "<si><t>a</t></si>")
             for c in cells.values()]
    books.append(workbook({"Folha1": good.replace('<row r="3">', '<row r="three">')}))
    books.append(workbook({"Folha1": good, "OASIS_ref": sheet({2: [1]}).replace('r="A2"', 'r="?"')}))
    table = files(spark, (0, "good", workbook({"Folha1": good})), *[(i + 1, "bad", b) for i, b in enumerate(books)])
    rows = workbooks.sheet_rows(table.coalesce(1), "Folha1").groupBy("upload_id").count().collect()
    assert [tuple(r) for r in rows] == [(0, 38)]
    problems = {r.upload_id: r.problem for r in workbooks.file_contents(table).collect()}
    assert problems.pop(0) is None and len(problems) == len(books) and all(problems.values())


def test_unknown_survey_columns_are_kept(spark):
    book = workbook({"inqueritos": sheet({1: ["Shoe size", "Imagem", "Jogadora"], 2: [38, 4, "Ana"]})})
    row = workbooks.self_reports(workbooks.sheet_rows(files(spark, (1, "a", book)), "inqueritos")).first()
    assert (row.athlete, row.image, row.comment, row.extra) == ("Ana", 4, None, {"Shoe size": "38"})


def test_files_and_tables_give_the_same_comparison(spark, tmp_path):
    raw = golden_tables(spark, replaced_copy=False)
    frames = {r.sheet_row: list(r)[2:] for r in raw.face_frames.collect()}
    survey = {r.sheet_row: [r.image, r.valence_normalized, r.athlete, r.arousal_normalized]
              for r in raw.self_reports.collect()}
    norms = {r.sheet_row: [r.arousal_norm, r.image_key, r.valence_norm] for r in raw.image_norms.collect()}
    book = workbook({
        "OASIS_ref": sheet({1: ["Arousal_OASIS", "Imagem", "Valence_OASIS"], **norms}),
        "Folha1": sheet({1: FRAME_TITLES, **frames}),
        "inqueritos": sheet({1: ["Imagem", "Valence normalizado", "Jogadora", "Arousal normalizado"], **survey})})
    (tmp_path / "11").mkdir()
    (tmp_path / "11" / "w1.xlsx").write_bytes(book)
    read = workbooks.study_tables(workbooks.workbook_folder(spark, str(tmp_path)), raw.stimulus_windows)
    expected = Study(spark, raw=raw).compared
    assert not expected.isEmpty()
    assert_same_rows(Study(spark, raw=read).compared.select(*compare.COMPARED_COLUMNS), expected.toPandas())
