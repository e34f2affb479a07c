"""A small JPEG reader for photo bytes held in a table column.

It reads sequential Huffman-coded images of 8 bits, grey or with three components,
at any sampling, with or without restart markers: what cameras write.  Progressive
and arithmetic-coded images count as undecodable, and so do images whose data end
early.  Orientation tags are ignored.
"""

from __future__ import annotations

import re
import struct

import numpy as np

SIGNATURE = b"\xff\xd8\xff"
#: The next marker behind coded data: stuffed zeros and restart markers belong to the data.
MARKER = re.compile(rb"\xff+([^\x00\xd0-\xd7\xff])")
RESTART = re.compile(rb"\xff[\xd0-\xd7]")

#: Positions of an 8 x 8 block in the order in which coefficients are stored: diagonal by diagonal, turning at the edges.
ZIGZAG = np.array(sorted(range(64), key=lambda i: (i // 8 + i % 8, i // 8 if (i // 8 + i % 8) % 2 else i % 8)))

#: Row u holds the u-th cosine, so that COSINES.T @ coefficients @ COSINES is a block of samples.
COSINES = np.array([[(0.5 if u else 0.125 ** 0.5) * np.cos((2 * x + 1) * u * np.pi / 16) for x in range(8)] for u in range(8)])


def _segments(data: bytes):
    """(marker, content, coded data behind it) of each part up to the end of the image."""
    at = 2
    while True:
        if data[at] != 0xFF:
            raise ValueError("no marker")
        while data[at] == 0xFF:
            at += 1
        marker = data[at]
        if marker == 0xD9:
            return
        (length,) = struct.unpack(">H", data[at + 1:at + 3])
        end = at + 1 + length
        if end > len(data):
            raise ValueError("truncated part")
        found = MARKER.search(data, end) if marker == 0xDA else None
        if marker == 0xDA and not found:
            raise ValueError("image data end early")
        behind = found.start() if found else end
        yield marker, data[at + 3:end], data[end:behind]
        at = behind


def _code_table(lengths: bytes, values: bytes) -> tuple[list[int], list[int]]:
    """Code length and value for each 16 bits that can lie ahead; length 0 where no code fits."""
    sizes, symbols, code, at = [0] * 65536, [0] * 65536, 0, 0
    for size, count in enumerate(lengths, 1):
        for value in values[at:at + count]:
            first, span = code << (16 - size), 1 << (16 - size)
            sizes[first:first + span], symbols[first:first + span] = [size] * span, [value] * span
            code += 1
        at += count
        code <<= 1
    return sizes, symbols


def _parse(data: bytes):
    """Size, components, tables and coded data of an image whose parts are complete."""
    if not data.startswith(SIGNATURE):
        raise ValueError("not a JPEG")
    quantised, codes, frame, scans, restart, colours = {}, {}, None, [], 0, None
    for marker, body, coded in _segments(data):
        if marker == 0xDB:
            while body:
                wide = body[0] >> 4
                table = np.frombuffer(body[1:65 + 64 * wide], ">u2" if wide else "u1")
                quantised[body[0] & 15], body = table.astype(float), body[65 + 64 * wide:]
        elif marker == 0xC4:
            while body:
                n = sum(body[1:17])
                codes[body[0]], body = (body[1:17], body[17:17 + n]), body[17 + n:]
        elif marker in (0xC0, 0xC1):
            depth, height, width, n = struct.unpack(">BHHB", body[:6])
            frame = height, width, [(body[i], body[i + 1] >> 4, body[i + 1] & 15, body[i + 2]) for i in range(6, 6 + 3 * n, 3)]
            if depth != 8 or n not in (1, 3) or not height or not width:
                raise ValueError("unsupported JPEG")
        elif 0xC2 <= marker <= 0xCF and marker != 0xC8:
            raise ValueError("unsupported coding")
        elif marker == 0xDD:
            (restart,) = struct.unpack(">H", body[:2])
        elif marker == 0xEE and body.startswith(b"Adobe"):
            colours = body[11]
        elif marker == 0xDA:
            parts = {body[i]: (body[i + 1] >> 4, body[i + 1] & 15) for i in range(1, 1 + 2 * body[0], 2)}
            scans.append((parts, dict(codes), restart, coded))
    if frame is None or not scans:
        raise ValueError("no image")
    return frame, quantised, scans, colours


def jpeg_info(data: bytes):
    """(height, width, stored channels) of a complete JPEG, else None."""
    try:
        (height, width, components), *_ = _parse(data)
    except (ValueError, IndexError, KeyError, struct.error):
        return None
    return height, width, len(components)


def _read_blocks(data: bytes, layout: list[tuple[int, list[int], tuple, tuple]], count: int, blocks: list[np.ndarray], first: int) -> None:
    """Decode ``count`` units of a stretch without restart markers into the coefficient arrays.

    ``layout`` gives, for each block of a unit, its component, its places in each unit, and its code tables.
    """
    data = data.replace(b"\xff\x00", b"\xff")
    size = len(data) * 8
    bits, held, at = 0, 0, 0
    last = [0] * len(blocks)
    for unit in range(first, first + count):
        for component, places, (dc_sizes, dc_values), (ac_sizes, ac_values) in layout:
            block, k = blocks[component][places[unit]], 0
            while k < 64:
                while held < 32:  # a code and its value take 31 bits at most; ones stand behind the end
                    piece = data[at:at + 8]
                    bits = bits << 64 | int.from_bytes(piece.ljust(8, b"\xff"), "big")
                    held, at = held + 64, at + 8
                ahead = bits >> (held - 16) & 0xFFFF
                sizes, values = (ac_sizes, ac_values) if k else (dc_sizes, dc_values)
                taken, value = sizes[ahead], values[ahead]
                if not taken:
                    raise ValueError("bad code")
                held -= taken
                skipped, length = (value >> 4, value & 15) if k else (0, value)
                amount = 0
                if length:
                    held -= length
                    amount = bits >> held & (1 << length) - 1
                    if not amount >> (length - 1):
                        amount += 1 - (1 << length)
                bits &= (1 << held) - 1
                if k == 0:
                    last[component] += amount
                    block[0] = last[component]
                elif length:
                    k += skipped
                    if k > 63:
                        raise ValueError("bad coefficient")
                    block[k] = amount
                elif skipped == 15:
                    k += 15
                else:
                    break
                k += 1
            if at * 8 - held > size:
                raise ValueError("image data end early")


def decode_rgb(data: bytes):
    """(height, width, stored channels, HxWx3 uint8 RGB) or None; grey is repeated into three channels."""
    try:
        (height, width, components), quantised, scans, colours = _parse(data)
        across, down = max(c[1] for c in components), max(c[2] for c in components)
        wide, high = -(-width // (8 * across)), -(-height // (8 * down))
        blocks = [np.zeros((high * v * wide * h, 64), np.int64) for _, h, v, _ in components]
        for parts, codes, restart, coded in scans:
            own = [i for i, c in enumerate(components) if c[0] in parts]
            tables = {key: _code_table(*value) for key, value in codes.items()}
            layout, units = [], wide * high
            for i in own:
                name, h, v, _ = components[i]
                kinds = tables[parts[name][0]], tables[16 + parts[name][1]]
                if len(own) == 1:  # a single component is stored row by row, without the padding of shared units
                    columns, rows = -(-width * h // (8 * across)), -(-height * v // (8 * down))
                    layout.append((i, [y * wide * h + x for y in range(rows) for x in range(columns)], *kinds))
                    units = rows * columns
                else:
                    layout += [(i, [(u // wide * v + y) * wide * h + u % wide * h + x for u in range(units)], *kinds)
                               for y in range(v) for x in range(h)]
            done, step = 0, restart or units
            for stretch in RESTART.split(coded) if restart else [coded]:
                _read_blocks(stretch, layout, min(step, units - done), blocks, done)
                done += min(step, units - done)
            if done < units:
                raise ValueError("image data end early")
        planes = []
        for (_, h, v, table), coefficients in zip(components, blocks):
            square = np.zeros((len(coefficients), 64))
            square[:, ZIGZAG] = coefficients * quantised[table]
            samples = COSINES.T @ square.reshape(-1, 8, 8) @ COSINES + 128
            plane = samples.reshape(high * v, wide * h, 8, 8).swapaxes(1, 2).reshape(high * v * 8, wide * h * 8)
            rows, columns = np.arange(height) * v // down, np.arange(width) * h // across
            planes.append(plane[rows][:, columns])
    except (ValueError, IndexError, KeyError, struct.error):
        return None
    if len(planes) == 1:
        rgb = np.repeat(planes[0][:, :, None], 3, axis=2)
    elif colours == 0:
        rgb = np.stack(planes, axis=2)
    else:
        y, blue, red = planes[0], planes[1] - 128, planes[2] - 128
        rgb = np.stack([y + 1.402 * red, y - 0.344136 * blue - 0.714136 * red, y + 1.772 * blue], axis=2)
    return height, width, len(planes), np.ascontiguousarray(np.clip(np.rint(rgb), 0, 255).astype(np.uint8))
