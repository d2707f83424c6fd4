"""Writes small SAS transport files, so that tests know what a file holds."""

import io
import struct
import zipfile
from fractions import Fraction

CARD = 80


def card(text):
    return text.encode("latin-1").ljust(CARD)


def ibm(value, width=8):
    """A number as a big-endian base-16 float of ``width`` bytes; a missing marker is given as its character."""
    if isinstance(value, str):
        return value.encode().ljust(width, b"\0")
    if value == 0:
        return bytes(width)
    fraction, exponent = abs(Fraction(value)), 64
    while fraction >= 1:
        fraction, exponent = fraction / 16, exponent + 1
    while fraction < Fraction(1, 16):
        fraction, exponent = fraction * 16, exponent - 1
    return bytes([exponent | (128 if value < 0 else 0)]) + int(fraction * 2 ** (8 * (width - 1))).to_bytes(width - 1, "big")


def transport_file(variables, rows):
    """``variables`` are ``(name, width, is_text)``; text cells are strings, other cells go through ``ibm``."""
    head = [
        "HEADER RECORD*******LIBRARY HEADER RECORD!!!!!!!000000000000000000000000000000",
        "SAS     SAS     SASLIB  9.4     X64" + " " * 29 + "01JAN00:00:00:00",
        "01JAN00:00:00:00",
        "HEADER RECORD*******MEMBER  HEADER RECORD!!!!!!!000000000000000001600000000140",
        "HEADER RECORD*******DSCRPTR HEADER RECORD!!!!!!!000000000000000000000000000000",
        "SAS     DATA    SASDATA 9.4     X64" + " " * 29 + "01JAN00:00:00:00",
        "01JAN00:00:00:00",
        f"HEADER RECORD*******NAMESTR HEADER RECORD!!!!!!!000000{len(variables):04d}00000000000000000000",
    ]
    names, offset = b"", 0
    for number, (name, width, is_text) in enumerate(variables, 1):
        names += struct.pack(">hhhh", 2 if is_text else 1, 0, width, number) + name.encode().ljust(8) + f"about {name}".encode().ljust(40)
        names += b" " * 28 + struct.pack(">i", offset) + b" " * 52
        offset += width
    names = names.ljust(-(-len(names) // CARD) * CARD)
    cells = b"".join(
        value.encode("latin-1").ljust(width) if is_text else ibm(value, width) for row in rows for value, (_, width, is_text) in zip(row, variables)
    )
    observations = "HEADER RECORD*******OBS     HEADER RECORD!!!!!!!000000000000000000000000000000"
    return b"".join(map(card, head)) + names + card(observations) + cells.ljust(-(-len(cells) // CARD) * CARD)


def zipped(**members):
    """A ZIP archive; underscores in a member's name stand for dots."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name.replace("_", "."), content)
    return bytearray(buffer.getvalue())
