"""Tables of an HTML text as grids of cell texts, read as browsers do."""

from __future__ import annotations

from html.parser import HTMLParser

#: Greatest column span that counts, as browsers have it.
MOST_COLUMNS = 1000


class _Table:
    """Rows of one table; a cell's text stands in every place that it spans."""

    def __init__(self) -> None:
        self.rows: list[list[str]] = []
        self.row: list[str] | None = None
        self.cell: list[str] | None = None
        self.spans = (1, 1)
        # Columns that a cell of an earlier row reaches into: its text, and the rows that are left.
        self.reaching: dict[int, tuple[str, float]] = {}
        self.later: dict[int, tuple[str, float]] = {}

    def start_row(self) -> None:
        self.end_row()
        self.row = []

    def start_cell(self, columns: int, rows: float) -> None:
        self.end_cell()
        if self.row is None:
            self.row = []
        self.cell, self.spans = [], (columns, rows)

    def _fill(self) -> None:
        while len(self.row) in self.reaching:
            column = len(self.row)
            text, left = self.reaching.pop(column)
            self.row.append(text)
            if left > 1:
                self.later[column] = text, left - 1

    def end_cell(self) -> None:
        if self.cell is None:
            return
        text, self.cell = "".join(self.cell).strip(), None
        self._fill()
        for _ in range(self.spans[0]):
            # A cell that is already there keeps its place.
            if self.spans[1] > 1:
                self.later[len(self.row)] = text, self.spans[1] - 1
            self.reaching.pop(len(self.row), None)
            self.row.append(text)

    def end_row(self) -> None:
        self.end_cell()
        if self.row is None:
            return
        while self.reaching:
            self._fill()
            if self.reaching:
                self.row.append("")
        if self.row:
            self.rows.append(self.row)
        self.row, self.reaching, self.later = None, self.later, {}

    def end_section(self) -> None:
        self.end_row()
        self.reaching = {}


class _Tables(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[_Table] = []
        self.open: list[_Table] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "table":
            self.tables.append(_Table())
            self.open.append(self.tables[-1])
        elif not self.open:
            return
        elif tag == "tr":
            self.open[-1].start_row()
        elif tag in ("td", "th"):
            found = dict(attrs)
            columns, rows = _span(found.get("colspan")), _span(found.get("rowspan"))
            self.open[-1].start_cell(min(columns or 1, MOST_COLUMNS), rows or float("inf"))
        elif tag in ("thead", "tbody", "tfoot"):
            self.open[-1].end_section()

    def handle_endtag(self, tag: str) -> None:
        if not self.open:
            return
        if tag in ("td", "th"):
            self.open[-1].end_cell()
        elif tag == "tr":
            self.open[-1].end_row()
        elif tag in ("thead", "tbody", "tfoot"):
            self.open[-1].end_section()
        elif tag == "table":
            self.open.pop().end_row()

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1].cell is not None:
            self.open[-1].cell.append(data)


def _span(value: str | None) -> int:
    """Number of an attribute; 1 if it has none."""
    digits = (value or "").strip()
    return int(digits) if digits.isascii() and digits.isdigit() and len(digits) < 10 else 1


def html_tables(text: str) -> list[list[list[str]]]:
    """Rows of every table in order of their start, those of nested tables apart; tables without rows are left out.

    End tags of cells, rows and sections may be missing, and so may the row around a cell. A cell that spans several
    columns or rows gives its text to each; a row span of 0 reaches to the end of the section.
    """
    parser = _Tables()
    parser.feed(text)
    parser.close()
    for table in parser.open:
        table.end_row()
    return [table.rows for table in parser.tables if table.rows]
