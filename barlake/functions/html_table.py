"""Reading the tables of one HTML page into header names and cell texts.

A small per-page helper run inside Spark tasks.  Cell text is the visible
text with entities decoded and surrounding white space trimmed; an empty cell
is ``None``.  Cells spanning rows or columns are repeated into every grid
position they cover.  Header rows are the leading rows made only of ``<th>``
cells (the first row when there are none); a column's name joins its trimmed,
non-empty, non-repeated header levels with a space.
"""

from __future__ import annotations

from html.parser import HTMLParser

_SKIPPED = {"script", "style"}


def _span(value: str | None) -> int:
    try:
        n = int(str(value).strip())
    except (TypeError, ValueError):
        return 1
    return n if n > 0 else 1


class _TableCollector(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[list[list[tuple[bool, str, int, int]]]] = []
        self._depth = 0
        self._skip = 0
        self._row: list[tuple[bool, str, int, int]] | None = None
        self._cell: list | None = None

    def _close_cell(self) -> None:
        if self._cell is not None:
            is_header, parts, rowspan, colspan = self._cell
            if self._row is None:
                self._row = []
            self._row.append((is_header, "".join(parts), rowspan, colspan))
            self._cell = None

    def _close_row(self) -> None:
        self._close_cell()
        if self._row is not None:
            if self.tables:
                self.tables[-1].append(self._row)
            self._row = None

    def handle_starttag(self, tag, attrs):
        if tag in _SKIPPED:
            self._skip += 1
            return
        if tag == "table":
            self._depth += 1
            if self._depth == 1:
                self.tables.append([])
            return
        if self._depth != 1:
            return
        if tag == "tr":
            self._close_row()
            self._row = []
        elif tag in ("td", "th"):
            self._close_cell()
            a = dict(attrs)
            self._cell = [tag == "th", [], _span(a.get("rowspan")), _span(a.get("colspan"))]

    def handle_endtag(self, tag):
        if tag in _SKIPPED:
            self._skip = max(0, self._skip - 1)
            return
        if tag == "table":
            if self._depth == 1:
                self._close_row()
            self._depth = max(0, self._depth - 1)
            return
        if self._depth != 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()

    def handle_data(self, data):
        if self._cell is not None and self._depth >= 1 and not self._skip:
            self._cell[1].append(data)


def _expand(rows: list[list[tuple[bool, str, int, int]]]) -> list[list[tuple[bool, str]]]:
    """Grid of ``(is_header, text)`` with row and column spans repeated."""
    grid: list[list[tuple[bool, str]]] = []
    carry: dict[int, list] = {}
    for row in rows:
        out: dict[int, tuple[bool, str]] = {}
        started: dict[int, list] = {}

        def take_carried(c: int) -> None:
            remaining, value = carry[c]
            out[c] = value
            if remaining <= 1:
                del carry[c]
            else:
                carry[c][0] = remaining - 1

        col = 0
        for is_header, text, rowspan, colspan in row:
            while col in carry:
                take_carried(col)
                col += 1
            for k in range(colspan):
                out[col + k] = (is_header, text)
                if rowspan > 1:
                    started[col + k] = [rowspan - 1, (is_header, text)]
            col += colspan
        for c in sorted(carry):
            if c not in out:
                take_carried(c)
        carry.update(started)
        width = max(out) + 1 if out else 0
        grid.append([out.get(c, (False, "")) for c in range(width)])
    return grid


def _clean(text: str) -> str | None:
    t = text.strip()
    return t or None


def read_tables(html: str | None) -> list[tuple[list[str], list[list[str | None]]]]:
    """Every top-level table of a page as ``(column names, data rows)``."""
    if not html:
        return []
    parser = _TableCollector()
    parser.feed(html)
    parser.close()
    parser._close_row()
    tables = []
    for raw in parser.tables:
        grid = _expand(raw)
        if not grid:
            tables.append(([], []))
            continue
        n_head = 0
        while n_head < len(grid) and grid[n_head] and all(h for h, _ in grid[n_head]):
            n_head += 1
        n_head = max(n_head, 1)
        width = max(len(r) for r in grid)
        names = []
        for c in range(width):
            levels: list[str] = []
            for r in grid[:n_head]:
                level = r[c][1].strip() if c < len(r) else ""
                if level and level not in levels:
                    levels.append(level)
            names.append(" ".join(levels))
        rows = [[_clean(r[c][1]) if c < len(r) else None for c in range(width)] for r in grid[n_head:]]
        tables.append((names, rows))
    return tables
