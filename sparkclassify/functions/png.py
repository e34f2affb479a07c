"""A small PNG reader for image bytes held in a table column.

Spark's image source decodes files on storage; when the bytes are already a
column (an upload log, a listing table) this helper decodes them inside
Arrow-batched tasks.  It handles 8-bit grey, grey+alpha, RGB, RGBA and
palette images without interlacing; anything else counts as undecodable.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def _chunks(data: bytes):
    pos = 8
    while pos + 8 <= len(data):
        (length,) = struct.unpack(">I", data[pos:pos + 4])
        kind = data[pos + 4:pos + 8]
        body = data[pos + 8:pos + 8 + length]
        if len(body) < length:
            raise ValueError("truncated chunk")
        yield kind, body
        pos += 12 + length
        if kind == b"IEND":
            return
    raise ValueError("no IEND chunk")


def _parse(data: bytes):
    if not data or not data.startswith(SIGNATURE):
        raise ValueError("not a PNG")
    header, idat, palette, trns = None, [], None, None
    for kind, body in _chunks(data):
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body[:13])
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"tRNS":
            trns = body
    if header is None:
        raise ValueError("no header")
    w, h, depth, ctype, _, _, interlace = header
    if depth != 8 or ctype not in _CHANNELS or interlace != 0 or w == 0 or h == 0:
        raise ValueError("unsupported PNG")
    raw = zlib.decompress(b"".join(idat))
    ch = _CHANNELS[ctype]
    stride = w * ch
    if len(raw) < h * (stride + 1):
        raise ValueError("short image data")
    rows = np.frombuffer(raw, dtype=np.uint8)[:h * (stride + 1)].reshape(h, stride + 1)
    if rows[:, 0].max() > 4:
        raise ValueError("bad filter")
    return w, h, ctype, ch, rows, palette, trns


def png_info(data: bytes):
    """(height, width, stored channels) of a decodable PNG, else None."""
    try:
        w, h, ctype, ch, _, palette, _ = _parse(data)
    except Exception:
        return None
    if ctype == 3 and palette is None:
        return None
    return h, w, {0: 1, 2: 3, 3: 3, 4: 2, 6: 4}[ctype]


def _unfilter(rows: np.ndarray, bpp: int) -> np.ndarray:
    h, n = rows.shape[0], rows.shape[1] - 1
    out = np.zeros((h, n), dtype=np.uint8)
    prev = np.zeros(n, dtype=np.int32)
    for y in range(h):
        f, line = rows[y, 0], rows[y, 1:].astype(np.int32)
        if f == 0:
            cur = line
        elif f == 1:
            cur = (np.cumsum(line.reshape(-1, bpp), axis=0) % 256).reshape(-1)
        elif f == 2:
            cur = (line + prev) % 256
        else:
            cur = line.copy()
            for i in range(0, n, bpp):
                a = cur[i - bpp:i] if i else np.zeros(bpp, dtype=np.int32)
                b = prev[i:i + bpp]
                if f == 3:
                    pred = (a + b) // 2
                else:
                    c = prev[i - bpp:i] if i else np.zeros(bpp, dtype=np.int32)
                    p = a + b - c
                    pa, pb, pc = np.abs(p - a), np.abs(p - b), np.abs(p - c)
                    pred = np.where((pa <= pb) & (pa <= pc), a, np.where(pb <= pc, b, c))
                cur[i:i + bpp] = (cur[i:i + bpp] + pred) % 256
        out[y] = cur
        prev = cur.astype(np.int32)
    return out


def decode_rgb(data: bytes):
    """(height, width, stored channels, HxWx3 uint8 RGB) or None.

    Grey is repeated into three channels and alpha is dropped, not blended.
    """
    try:
        w, h, ctype, ch, rows, palette, _ = _parse(data)
        pix = _unfilter(rows, ch).reshape(h, w, ch)
    except Exception:
        return None
    if ctype == 0:
        rgb, stored = np.repeat(pix, 3, axis=2), 1
    elif ctype == 4:
        rgb, stored = np.repeat(pix[:, :, :1], 3, axis=2), 2
    elif ctype == 2:
        rgb, stored = pix, 3
    elif ctype == 6:
        rgb, stored = pix[:, :, :3], 4
    else:
        if palette is None or pix.max() >= len(palette):
            return None
        rgb, stored = palette[pix[:, :, 0]], 3
    return h, w, stored, np.ascontiguousarray(rgb)
