"""Detect private keys and signed tokens by their structure."""

import base64
import json
import re

_OPENSSH_MAGIC = b"openssh-key-v1\0"
# OpenPGP packets: (tag, version) pairs for secret keys, and the user id and signature tags.
_OPENPGP_SECRET_KEYS = ((5, b"\3"), (5, b"\4"), (5, b"\5"), (5, b"\6"))
_OPENPGP_CERTIFICATION = {13, 2}

# The DER tags of each format's fields: 02 integer, 04 octets, 06 object identifier, 30 sequence.
_RSA_TAGS = re.compile(rb"\x02{9}\x30?")
_DSA_TAGS = re.compile(rb"\x02{6}")
_EC_TAGS = re.compile(rb"\x02\x04\xa0?\xa1?")
_PKCS8_TAGS = re.compile(rb"\x02\x30\x04\xa0?\x81?")
_ENCRYPTED_TAGS = re.compile(rb"\x30\x04")
# OID prefixes of password-based ciphers: 1.2.840.113549.1.5 and 1.2.840.113549.1.12.
_PASSWORD_CIPHERS = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)

# Valid signature sizes in bytes for each JSON Web Signature algorithm.
_SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
} | dict.fromkeys(
    ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 2049, 64)
)


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), "-_", validate=True
        )
    except ValueError:
        return b""


def _parse_der_fields(data: bytes) -> tuple[bytes, list[bytes]]:
    """Return DER element tags and contents, both empty unless they span ``data`` exactly."""
    tags, contents, position = bytearray(), [], 0
    while position + 2 <= len(data):
        size, start = data[position + 1], position + 2
        if size > 0x7F:
            start += size - 0x80
            size = int.from_bytes(data[position + 2 : start])
        tags.append(data[position])
        contents.append(data[start : start + size])
        position = start + size
    return (bytes(tags), contents) if position == len(data) else (b"", [])


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    tags, fields = _parse_der_fields(identifier)
    return fields[0] if tags.startswith(b"\x06") else b""


def _detect_der_key_format(data: bytes) -> str | None:
    tags, fields = _parse_der_fields(data)
    if tags != b"\x30":
        return None
    tags, fields = _parse_der_fields(fields[0])
    if _ENCRYPTED_TAGS.fullmatch(tags):
        return (
            "encrypted_key"
            if _parse_algorithm_oid(fields[0]).startswith(_PASSWORD_CIPHERS)
            else None
        )
    if not fields or fields[0] not in (b"\0", b"\1"):
        return None
    if _RSA_TAGS.fullmatch(tags):
        return "rsa_key"
    if _DSA_TAGS.fullmatch(tags):
        return "dsa_key"
    if _EC_TAGS.fullmatch(tags):
        return "ec_key"
    if _PKCS8_TAGS.fullmatch(tags) and _parse_algorithm_oid(fields[1]):
        inner_tags, _ = _parse_der_fields(fields[2])
        return "pkcs8_key" if len(inner_tags) == 1 else None
    return None


def _is_openssh_key(data: bytes) -> bool:
    """Check for a cipher, KDF, KDF options, a key count of 1, then public and private sections."""

    def skip_strings(position: int, count: int) -> int:
        for _ in range(count):
            position += 4 + int.from_bytes(data[position : position + 4])
        return position

    count_offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    n_keys = int.from_bytes(data[count_offset : count_offset + 4])
    # Authenticated ciphers append a 16-byte tag.
    return n_keys == 1 and len(data) - skip_strings(count_offset + 4, 2) in (0, 16)


def _is_openpgp_key(data: bytes) -> bool:
    """Check for packets that span ``data`` exactly: a secret key, then a user id and signature."""
    packets, position = [], 0
    while position + 2 < len(data) and data[position] > 0x7F:
        tag_byte, length_byte = data[position : position + 2]
        if tag_byte < 0xC0:
            tag, start = tag_byte >> 2 & 0x0F, position + 1 + 2 ** (tag_byte & 3)
            size = int.from_bytes(data[position + 1 : start])
        elif length_byte < 192:
            tag, start, size = tag_byte & 0x3F, position + 2, length_byte
        elif length_byte < 224:
            tag, start = tag_byte & 0x3F, position + 3
            size = (length_byte - 192) * 256 + data[position + 2] + 192
        else:
            tag, start = tag_byte & 0x3F, position + 6
            size = int.from_bytes(data[position + 2 : start])
        packets.append((tag, data[start : start + 1]))
        position = start + size
    is_certified = {tag for tag, _ in packets} >= _OPENPGP_CERTIFICATION
    return position == len(data) and is_certified and packets[0] in _OPENPGP_SECRET_KEYS


def detect_private_key_format(data: bytes) -> str | None:
    """Return the key format if ``data`` is exactly one complete private key.

    Returns None for anything else, including public keys.
    """
    if data.startswith(_OPENSSH_MAGIC):
        return "openssh_key" if _is_openssh_key(data) else None
    if data.startswith(b"\x30"):
        return _detect_der_key_format(data)
    return "openpgp_key" if _is_openpgp_key(data) else None


def is_signed_token(header: str, signature: str) -> bool:
    """Return whether the signature size is valid for the algorithm named in the JWS header."""
    try:
        valid_sizes = _SIGNATURE_SIZES[json.loads(decode_base64(header))["alg"]]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
    return len(decode_base64(signature)) in valid_sizes
