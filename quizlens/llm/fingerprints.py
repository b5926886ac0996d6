"""SimHash fingerprints of texts, computed a batch at a time."""

from __future__ import annotations

import numpy as np
import xxhash

# ASCII capitals to small letters; every other byte stays, so UTF-8 stays intact.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

SEED = 42
_CHUNK = 1 << 16  # shingles whose bits are unpacked at once


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text of fewer words than a shingle counts as one shingle; one without words
    (null, empty or blank) has fingerprint 0. A bit is set when more than half
    of the shingles' XXH64 hashes have it set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    join = b" ".join
    if len(words) <= shingle_words:
        shingles = [join(words)]
    else:
        shingles = map(join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in shingles), dtype="<u8")
    set_bits = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = hashes[at:at + _CHUNK].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * set_bits > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])
