"""Streaming decompression for every codec Spark supports for text output."""

from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa

_READ_BUFFER_BYTES = 2**22
# Hadoop compresses 256 KB at a time by default, so a chunk above this limit indicates corruption.
_MAX_CHUNK_BYTES = 2**26
# LZ4 frame format: magic number, descriptor for independent blocks of up to 4 MB, and end mark.
_LZ4_MAGIC = b"\x04\x22\x4d\x18"
_LZ4_DESCRIPTOR = b"\x60\x70\x73"
_LZ4_END = bytes(4)


def _decompress_stream(codec: str, packed: BinaryIO) -> Iterator[bytes]:
    return iter(
        partial(pa.CompressedInputStream(packed, codec).read, _READ_BUFFER_BYTES), b""
    )


def _decompress_hadoop_blocks(
    unpack_chunk: Callable[[bytes], bytes], packed: BinaryIO
) -> Iterator[bytes]:
    """Decompress Hadoop blocks, each an uncompressed size followed by length-prefixed compressed chunks."""

    def read_exactly(size: int) -> bytes:
        if size > _MAX_CHUNK_BYTES or len(content := packed.read(size)) < size:
            raise OSError("A block is cut off or damaged.")
        return content

    while first_byte := packed.read(1):
        remaining_bytes = int.from_bytes(first_byte + read_exactly(3))
        while remaining_bytes > 0:
            decompressed = unpack_chunk(read_exactly(int.from_bytes(read_exactly(4))))
            remaining_bytes -= len(decompressed)
            yield decompressed
        if remaining_bytes:
            raise OSError("A block holds more than it states.")


def _decompress_snappy_chunk(chunk: bytes) -> bytes:
    """Decompress a Snappy chunk, which starts with its uncompressed size as a varint."""
    size = 0
    for position, byte in enumerate(chunk[:4]):
        size |= (byte & 127) << 7 * position
        if byte < 128:
            return pa.decompress(chunk, size, "snappy", asbytes=True)
    raise OSError("A chunk does not state its size.")


def _decompress_lz4_chunk(chunk: bytes) -> bytes:
    """Decompress a raw LZ4 block. Its uncompressed size is unknown, so wrap it in a frame, which needs no size."""
    frame = (
        _LZ4_MAGIC
        + _LZ4_DESCRIPTOR
        + len(chunk).to_bytes(4, "little")
        + chunk
        + _LZ4_END
    )
    return b"".join(_decompress_stream("lz4", pa.BufferReader(frame)))


def _decompress_lz4(packed: BinaryIO) -> Iterator[bytes]:
    """Detect the format and decompress. The ``lz4`` CLI and Hadoop use the same extension for different formats."""
    is_frame = packed.read(len(_LZ4_MAGIC)) == _LZ4_MAGIC
    packed.seek(0)
    return (
        _decompress_stream("lz4", packed)
        if is_frame
        else _decompress_hadoop_blocks(_decompress_lz4_chunk, packed)
    )


# Maps each file extension to a function that yields decompressed chunks or raises OSError.
CODECS: dict[str, Callable[[BinaryIO], Iterator[bytes]]] = {
    "bz2": partial(_decompress_stream, "bz2"),
    "deflate": partial(_decompress_stream, "gzip"),
    "gz": partial(_decompress_stream, "gzip"),
    "lz4": _decompress_lz4,
    "snappy": partial(_decompress_hadoop_blocks, _decompress_snappy_chunk),
    "zst": partial(_decompress_stream, "zstd"),
    "zstd": partial(_decompress_stream, "zstd"),
}
