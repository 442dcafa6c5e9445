"""Plain-Python versions of the dialect readers, written as character state machines.

They are slow and hold whole files in memory: they exist only to check the
Spark readers on small inputs.
"""

from __future__ import annotations

C1 = bytes(range(0x80, 0xA0))


def decode(raw: bytes, enc: str) -> str:
    if enc == "latin1":
        return raw.decode("latin-1")
    if enc == "cp1252":
        return raw.decode("cp1252", errors="replace")
    return raw.decode("utf-8", errors="replace")


def file_lines(lines: list[tuple[int, bytes]], enc: str) -> list[tuple[int, str]]:
    """Sorted, decoded lines; a UTF-8 BOM is dropped from line 0."""
    out = []
    for no, raw in sorted(lines):
        if no == 0 and raw.startswith(b"\xef\xbb\xbf"):
            raw = raw[3:]
        out.append((no, decode(raw, enc)))
    return out


def header_names(line: str, d: str) -> list[str]:
    if line.endswith("\r"):
        line = line[:-1]
    names, i, n = [], 0, len(line)
    while True:
        start = i
        if i < n and line[i] == '"':
            i += 1
            while i < n:
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        i += 2
                        continue
                    i += 1
                    break
                i += 1
        while i < n and not line.startswith(d, i):
            i += 1
        tok = line[start:i].strip(" ")
        if len(tok) >= 2 and tok[0] == '"' and tok[-1] == '"':
            tok = tok[1:-1].replace('""', '"')
        names.append(tok)
        if i >= n:
            return names
        i += len(d)


def _ends_inside(text: str, d: str, inside: bool) -> bool:
    """Run the quoted-dialect machine over one line; True if it ends inside quotes."""
    state = "quoted" if inside else "start"
    i, n = 0, len(text)
    while i < n:
        c = text[i]
        if state == "start":
            if c == '"':
                state = "quoted"
            elif text.startswith(d, i):
                i += len(d) - 1
            else:
                state = "field"
        elif state == "field":
            if text.startswith(d, i):
                state = "start"
                i += len(d) - 1
        elif state == "quoted":
            if c == '"':
                state = "quote_in_quoted"
        elif state == "quote_in_quoted":
            if c == '"':
                state = "quoted"
            elif text.startswith(d, i):
                state = "start"
                i += len(d) - 1
            else:
                state = "field"
        i += 1
    return state == "quoted"


def _quoted_values(rec: str, d: str) -> list:
    vals, i, n = [], 0, len(rec)
    while True:
        if i < n and rec[i] == '"':
            i += 1
            buf = []
            closed = False
            while i < n:
                if rec[i] == '"':
                    if i + 1 < n and rec[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    closed = True
                    break
                buf.append(rec[i])
                i += 1
            if closed:
                while i < n and not rec.startswith(d, i):
                    buf.append(rec[i])
                    i += 1
            vals.append("".join(buf))
        else:
            start = i
            while i < n and not rec.startswith(d, i):
                i += 1
            v = rec[start:i]
            vals.append(v if v != "" else None)
        if i >= n:
            return vals
        i += len(d)


def quoted_records(lines: list[tuple[int, str]], d: str) -> list[tuple[int, list]]:
    """All records (header included) as (first_line_no, values)."""
    records, cur, inside = [], None, False
    for no, text in lines:
        if not inside:
            if text in ("", "\r"):
                continue
            cur = (no, [text])
        else:
            cur[1].append(text)
        inside = _ends_inside(text, d, inside)
        if not inside:
            records.append(cur)
            cur = None
    if cur is not None:
        records.append(cur)
    out = []
    for first, parts in records:
        rec = "\n".join(parts)
        if rec.endswith("\r"):
            rec = rec[:-1]
        out.append((first, _quoted_values(rec, d)))
    return out


def raw_records(lines: list[tuple[int, str]], d: str, h: int) -> list[tuple[int, list, int]]:
    out = []
    for no, text in lines:
        if no == 0 or text in ("", "\r"):
            continue
        if text.endswith("\r"):
            text = text[:-1]
        pieces = text.split(d)
        fields = text.split(d, h - 1) if h > 0 else pieces
        out.append((no, [f if f != "" else None for f in fields], len(pieces)))
    return out


def escaped_records(lines: list[tuple[int, str]], d: str) -> list[tuple[int, list | None, int | None]]:
    out = []
    for no, text in lines:
        if no == 0 or text in ("", "\r"):
            continue
        run = len(text) - len(text.rstrip("\\"))
        if run % 2 == 1:
            out.append((no, None, None))
            continue
        fields, buf, raw_tok, i = [], [], [], 0
        while i < len(text):
            c = text[i]
            if c == "\\" and i + 1 < len(text):
                nxt = text[i + 1]
                raw_tok.append(c + nxt)
                buf.append({"n": "\n", "t": "\t", "0": "\0"}.get(nxt, nxt))
                i += 2
                continue
            if text.startswith(d, i):
                tok = "".join(raw_tok)
                fields.append(None if tok == "\\N" else "".join(buf))
                buf, raw_tok = [], []
                i += len(d)
                continue
            buf.append(c)
            raw_tok.append(c)
            i += 1
        tok = "".join(raw_tok)
        fields.append(None if tok == "\\N" else "".join(buf))
        out.append((no, fields, len(fields)))
    return out
