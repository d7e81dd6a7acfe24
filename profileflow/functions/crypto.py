"""Column encryption with Spark's built-in AES.

Each personal field becomes the base64 text of AES-128 in ECB mode with PKCS7 padding
over its UTF-8 bytes. ECB is deterministic, which the history table needs because the
encrypted email is part of its key and lookups encrypt the searched email the same way.
``aes_encrypt`` runs inside whole-stage code generation, so no Python worker is involved.

``base64`` may wrap its output with CRLF every 76 characters depending on a session
setting; the breaks are removed so that stored keys never depend on that setting.

``aes_encrypt`` sets up a cipher for every value, which makes encryption the largest CPU
cost of curation; each field is therefore encrypted once per message and the same
ciphertext feeds every store.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _key(key: bytes | Column) -> Column:
    return key if isinstance(key, Column) else F.lit(bytearray(key))


# Deterministic mode (equal plaintexts give equal ciphertexts, needed for keys and lookups)
# and randomised authenticated mode (a fresh IV per value, for fields never matched on).
DETERMINISTIC = "ECB"
RANDOMISED = "GCM"
_PADDING = {DETERMINISTIC: "PKCS", RANDOMISED: "DEFAULT"}


def encrypt(value: Column, key: bytes | Column, mode: str = DETERMINISTIC) -> Column:
    """Base64 ciphertext of ``value``; NULL where it or the key is NULL."""
    cipher = F.aes_encrypt(value.cast("binary"), _key(key), F.lit(mode), F.lit(_PADDING[mode]))
    return F.replace(F.base64(cipher), F.lit("\r\n"), F.lit(""))


def decrypt(value: Column, key: bytes | Column, mode: str = DETERMINISTIC) -> Column:
    """Plaintext of a column written by :func:`encrypt`; for audits and tests."""
    plain = F.aes_decrypt(F.unbase64(value), _key(key), F.lit(mode), F.lit(_PADDING[mode]))
    return plain.cast("string")


def encrypt_literal(text: str, key: bytes) -> Column:
    """Ciphertext of a plaintext constant, for lookups by encrypted key."""
    return encrypt(F.lit(text), key)


_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def encrypt_user(email: Column, key: bytes) -> Column:
    """One ciphertext for all spellings of an email: outer spaces and the case of A-Z are ignored."""
    return encrypt(F.translate(F.trim(email), _UPPER, _LOWER), key)
