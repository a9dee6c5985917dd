"""Secrets in text: known forms, and strings near sensitive words that do not compress.

Beside patterns for assigned values, access keys and long hexadecimal strings, each token near a word
such as "password" is compressed with a dictionary of the text around it and of common
identifiers. Names and words that the surroundings explain cost few bytes; a random key costs nearly as
many as it has.
"""

from __future__ import annotations

import re

import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "novel")

SENSITIVE = re.compile(r"(?ai:passw|passphrase|secret|token|credential|bearer|authoriz|private|api.?key|access.?key|sign(?:ing|ature).?key)")
#: Parts of words, one of which every match of ASSIGN or SENSITIVE has in lower case; looking for them first is fast.
HINTS = ("passw", "secret", "token", "key", "passphrase", "credential", "bearer", "authoriz", "private")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: A shorter string that directly follows a sensitive word, as in "the password is x7Rk29qLm".
SHORT = re.compile(SENSITIVE.pattern + r"""[A-Za-z]*["']?(?:\x20*(?:=>|[:=,]|\x20is|\x20was)?)\x20*["'`(]?(?<![A-Za-z0-9+/_=-])([A-Za-z0-9+/_=-]{8,15})(?![A-Za-z0-9+/_=-])""")
#: How far before or after a sensitive word a string is still in its context, and how much text around a string primes the dictionary.
REACH, AROUND = 64, 1024
#: What parts the lines of one long secret, also where they are quoted or escaped.
BREAK = r"""(?:\s|\\[nrt]|["',;>#|*])"""
ADJOINING = re.compile(BREAK + "{1,40}")
#: A private key between its BEGIN and END lines, without header lines. Lines shorter than 16 letters belong to it only before the END line.
KEY_BLOCK = re.compile(rf"""BEGIN\x20[A-Z0-9\x20]{{0,40}}PRIVATE\x20KEY(?:\x20BLOCK)?-----(?:{BREAK}++[A-Z][A-Za-z-]++:\x20[^\n\\]*+)*+{BREAK}*+
    ([A-Za-z0-9+/=]{{16,}}+(?:{BREAK}++[A-Za-z0-9+/=]{{16,}}+)*+(?:(?:{BREAK}++[A-Za-z0-9+/=]++){{1,2}}(?={BREAK}*+-----END))?)""", re.X)
#: Letters that read as words or names, such as userTokenStore or a/long-path; random letters hardly ever do.
NAME = re.compile(r"(?:[+/_=-]|[A-Z]{3,}|[A-Z]?[a-z]{2,}|(?<![A-Za-z])[A-Za-z](?![A-Za-z]))+")
#: Names common in code and configuration.
IDENTIFIERS = """
access_token account_id address admin algorithm api_key application authorization aws_access_key_id
aws_secret_access_key base64 bearer bucket certificate client_id client_secret config configuration
connection_string content_type credentials customer database_url default_value description development
document_id encryption_key endpoint environment example expires_in filename function hostname identifier
import index integration localhost message metadata namespace organization parameter password placeholder
private_key production project_id properties public_key refresh_token region repository request_id response
return secret_key secret_name security_token service_account session_id signature staging string
subscription timestamp token_type undefined username variable version your_api_key_here changeme
0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ
""".encode()


def new_bytes(text: str, start: int, end: int) -> int:
    """How many bytes the string at ``start:end`` adds to what its surroundings and the identifiers say.

    Other copies of the string nearby do not count as its surroundings."""
    string = text[start:end]
    around = (text[max(0, start - AROUND):start] + "\n" + text[end:end + AROUND]).replace(string, " ")
    primed = zstandard.ZstdCompressionDict(IDENTIFIERS + around.encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=9, dict_data=primed, write_content_size=False, write_dict_id=False)
    return len(packer.compress(string.encode())) - len(packer.compress(b""))


def find_secrets(text: str | None, novelty: float = 0.6) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of each secret by start, then kind in the order of KINDS.

    ``novelty``: the least share of new bytes in a string of kind "novel". Such a string has letters that are
    no name, is near a sensitive word or adjoins another novel string, and overlaps no secret of another kind.
    The lines of a private key are one novel string."""
    if not text:
        return []
    found = [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    lower = text.lower()
    if not any(hint in lower for hint in HINTS):
        return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))
    found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(*m.span(1), "novel") for m in KEY_BLOCK.finditer(text) if new_bytes(text, *m.span(1)) >= novelty * len(m[1])]
    # So few bytes tell little about a word with a number after it, so it has to look random as well.
    short = [m.span(1) for m in SHORT.finditer(text) if re.search(r"[0-9]", m[1]) and re.search(r"[A-Za-z]", m[1])
             and not NAME.fullmatch(m[1].rstrip("0123456789"))]
    found += [(s, e, "novel") for s, e in short if not any(s < end and e > start for start, end, _ in found) and new_bytes(text, s, e) >= novelty * (e - s)]
    taken, at = sorted(found), 0
    words, near = [m.span() for m in SENSITIVE.finditer(text)], 0
    last = -1
    for m in TOKEN.finditer(text) if words else ():
        start, end = m.span()
        while near < len(words) and words[near][1] + REACH < start:
            near += 1
        if not (near < len(words) and words[near][0] <= end + REACH) and not (last >= 0 and ADJOINING.fullmatch(text, last, start)):
            continue
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if any(s < end and e > start for s, e, _ in taken[at:at + 8]):
            continue
        if re.search(r"[A-Za-z]", m[0]) and not NAME.fullmatch(m[0]) and new_bytes(text, start, end) >= novelty * len(m[0]):
            found.append((start, end, "novel"))
            last = end
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def secrets(text: Column, novelty: float = 0.6) -> Column:
    """A column of ``array<struct<start, end, kind>>``: where a whole text has secrets, in code points.

    Null and empty texts have none. Only the text is read, so equal rows get equal results."""
    @F.pandas_udf("array<struct<start:int,end:int,kind:string>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": s, "end": e, "kind": k} for s, e, k in find_secrets(t, novelty)] for t in texts])

    return found(text)


def masked(text: Column, novelty: float = 0.6, mask: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mask``; overlapping secrets are replaced as one. Null stays null."""
    def hide(text: str | None) -> str | None:
        spans: list[list[int]] = []
        for start, end, _ in find_secrets(text, novelty):
            if spans and start < spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], end)
            else:
                spans.append([start, end])
        for start, end in reversed(spans):
            text = text[:start] + mask + text[end:]
        return text

    @F.pandas_udf("string")
    def hidden(texts: pd.Series) -> pd.Series:
        return texts.map(hide)

    return hidden(text)
