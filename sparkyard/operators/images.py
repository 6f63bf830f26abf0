"""Image preparation on Spark: decode files, label by class folder, convert to RGB, resize by
nearest neighbour, scale to [0, 1]; seeded augmentation; texture statistics for classifiers.

Images come as files in a table's rows (PNG) or from a folder, through Spark's image source.
NumPy works on one image at a time inside tasks, and results leave a task in small batches,
because a prepared image takes far more room than its file.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SIZE = 200
TEXTURE_STATISTICS = 10
# Prepared images that leave a task together; 32 of 200 x 200 pixels are 15 MB.
OUTPUT_ROWS = 32
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel by PNG colour type: grey, RGB, palette, grey with alpha, RGB with alpha.
PNG_SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Larger pictures count as unreadable, so that a damaged header cannot exhaust a task's memory.
MAX_PIXELS = 100_000_000


# --- PNG files ----------------------------------------------------------------------

def _png_chunks(data: bytes) -> Iterator[tuple[bytes, bytes]]:
    at = len(PNG_SIGNATURE)
    while at + 8 <= len(data):
        length, kind = struct.unpack_from(">I4s", data, at)
        yield kind, data[at + 8:at + 8 + length]
        at += length + 12


def _paeth(left: int, up: int, corner: int) -> int:
    guess = left + up - corner
    distances = abs(guess - left), abs(guess - up), abs(guess - corner)
    return (left, up, corner)[distances.index(min(distances))]


def _unfilter(rows: np.ndarray, step: int) -> np.ndarray:
    """Undo the per-row prediction; ``rows`` start with their filter type, pixels take ``step`` bytes."""
    out = np.zeros((len(rows), rows.shape[1] - 1), np.uint8)
    above = np.zeros(rows.shape[1] - 1, np.uint8)
    for y, row in enumerate(rows):
        kind, line = row[0], row[1:]
        if kind == 1:
            padded = np.zeros(-(-len(line) // step) * step, np.uint8)
            padded[:len(line)] = line
            line = np.cumsum(padded.reshape(-1, step), axis=0, dtype=np.uint8).reshape(-1)[:len(line)]
        elif kind == 2:
            line = line + above
        elif kind in (3, 4):
            done, up = [0] * step + line.tolist(), [0] * step + above.tolist()
            for i in range(step, len(done)):
                left = done[i - step]
                guess = (left + up[i]) // 2 if kind == 3 else _paeth(left, up[i], up[i - step])
                done[i] = (done[i] + guess) & 255
            line = np.array(done[step:], np.uint8)
        elif kind:
            raise ValueError(f"unknown row filter {kind}")
        out[y] = above = line
    return out


def decode_png(data: bytes | None) -> np.ndarray | None:
    """A PNG file as an RGB ``uint8`` array (height, width, 3); None if it cannot be read.

    Grey and palette images become RGB, transparency is dropped, and 16-bit samples keep their
    upper byte. Interlaced files count as unreadable.
    """
    try:
        if not data or not data.startswith(PNG_SIGNATURE):
            return None
        header, palette, packed = None, None, []
        for kind, body in _png_chunks(data):
            if kind == b"IHDR":
                header = struct.unpack(">IIBBBBB", body)
            elif kind == b"PLTE":
                palette = np.frombuffer(body, np.uint8).reshape(-1, 3)
            elif kind == b"IDAT":
                packed.append(body)
        width, height, depth, colour, _, _, interlaced = header
        if interlaced or not 0 < width * height <= MAX_PIXELS:
            return None
        samples = PNG_SAMPLES[colour]
        row_bytes = (width * samples * depth + 7) // 8
        needed = height * (row_bytes + 1)
        raw = np.frombuffer(zlib.decompressobj().decompress(b"".join(packed), needed), np.uint8)
        rows = _unfilter(raw.reshape(height, row_bytes + 1), max(1, samples * depth // 8))
        if depth == 16:
            rows = rows[:, ::2]
        elif depth < 8:
            bits = np.unpackbits(rows, axis=1).reshape(height, -1, depth)
            rows = np.packbits(bits, axis=2)[:, :, 0] >> (8 - depth)
            if colour == 0:
                rows = rows * (255 // (2 ** depth - 1))
        pixels = rows[:, :width * samples].reshape(height, width, samples)
        if colour == 3:
            return palette[pixels[:, :, 0]]
        return np.repeat(pixels[:, :, :1], 3, axis=2) if samples < 3 else pixels[:, :, :3]
    except (KeyError, IndexError, TypeError, ValueError, struct.error, zlib.error):
        return None


# --- preparation --------------------------------------------------------------------

def read_images(spark, path: str) -> DataFrame:
    """Images under ``path`` (one sub-folder per class), with their class label."""
    df = spark.read.format("image").option("dropInvalid", True).option("recursiveFileLookup", True).load(path)
    label = F.element_at(F.split(F.col("image.origin"), "/"), -2)
    return df.select(F.col("image.origin").alias("path"), label.alias("label"), "image")


def _nearest_index(n_in: int, n_out: int) -> np.ndarray:
    return np.minimum(((np.arange(n_out) + 0.5) * n_in / n_out).astype(np.int64), n_in - 1)


def resize(rgb: np.ndarray, size: int) -> np.ndarray:
    """``size`` x ``size`` pixels by nearest neighbour, scaled to [0, 1]."""
    near = rgb[_nearest_index(rgb.shape[0], size)][:, _nearest_index(rgb.shape[1], size)]
    return near.astype(np.float32) / np.float32(255)


def to_rgb_array(height: int, width: int, channels: int, data: bytes) -> np.ndarray:
    """The image source's BGR(A) or grey bytes as an RGB ``uint8`` array (h, w, 3)."""
    a = np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)
    if channels == 1:
        return np.repeat(a, 3, axis=2)
    return a[:, :, 2::-1] if channels >= 3 else np.repeat(a[:, :, :1], 3, axis=2)


def tensor_udf(size: int):
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def tensor(h: pd.Series, w: pd.Series, c: pd.Series, data: pd.Series) -> pd.Series:
        return pd.Series([resize(to_rgb_array(int(hh), int(ww), int(cc), dd), size).reshape(-1)
                          for hh, ww, cc, dd in zip(h, w, c, data)])
    return tensor


def image_tensors(images: DataFrame, size: int = SIZE) -> DataFrame:
    """``(path, label, tensor)`` with ``tensor`` a flat size x size x 3 float array in [0, 1]."""
    i = F.col("image")
    return images.select("path", "label", tensor_udf(size)(i["height"], i["width"], i["nChannels"], i["data"]).alias("tensor"))


def _from_files(files: DataFrame, keep: Sequence[str], content_col: str, made: str,
                make: Callable[[object, np.ndarray | None], Iterable[tuple]]) -> DataFrame:
    """``keep`` columns of every file with the columns ``made`` (a schema), in small batches.

    ``make`` gets the value of the first ``keep`` column and the pixels (None if unreadable), and
    yields the made columns of each row. The kept columns travel along, so that large results need
    no join.
    """
    source = files.select(*keep, F.col(content_col).cast("binary").alias("_content"))
    schema = T.StructType(source.schema.fields[:-1] + T.StructType.fromDDL(made).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(schema)

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows), target)],
                                              schema=target)
        rows: list[tuple] = []
        for batch in batches:
            for i in range(batch.num_rows):
                kept = tuple(column[i].as_py() for column in batch.columns[:-1])
                for row in make(kept[0], decode_png(batch.column(len(kept))[i].as_py())):
                    rows.append(kept + row)
                    if len(rows) == OUTPUT_ROWS:
                        yield packed(rows)
                        rows = []
        if rows:
            yield packed(rows)

    return source.mapInArrow(run, schema)


def file_tensors(files: DataFrame, keep: Sequence[str], content_col: str = "content", size: int = SIZE) -> DataFrame:
    """``keep`` columns and the ``tensor`` of every readable PNG file."""
    return _from_files(files, keep, content_col, "tensor array<float>",
                       lambda _, rgb: [] if rgb is None else [(resize(rgb, size).reshape(-1),)])


# --- augmentation -------------------------------------------------------------------

def _augment(img: np.ndarray, rng: np.random.Generator, rotation: float, shift: float, zoom: float,
             flip: bool) -> np.ndarray:
    h, w, _ = img.shape
    angle = np.deg2rad(rng.uniform(-rotation, rotation))
    tx, ty = rng.uniform(-shift, shift) * w, rng.uniform(-shift, shift) * h
    z = rng.uniform(1 - zoom, 1 + zoom)
    do_flip = flip and rng.random() < 0.5
    ys, xs = np.mgrid[0:h, 0:w].astype(np.float64)
    cx, cy = (w - 1) / 2.0, (h - 1) / 2.0
    x0, y0 = xs - cx - tx, ys - cy - ty
    cos, sin = np.cos(angle), np.sin(angle)
    sx = (cos * x0 + sin * y0) / z + cx
    sy = (-sin * x0 + cos * y0) / z + cy
    # nearest fill: coordinates outside the image take the closest edge pixel
    sx = np.clip(np.rint(sx), 0, w - 1).astype(np.int64)
    sy = np.clip(np.rint(sy), 0, h - 1).astype(np.int64)
    out = img[sy, sx]
    return out[:, ::-1] if do_flip else out


def augment_udf(size: int, seed: int, rotation: float, shift: float, zoom: float, flip: bool):
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def aug(tensor: pd.Series, key: pd.Series, copy: pd.Series) -> pd.Series:
        out = []
        for t, k, c in zip(tensor, key, copy):
            rng = np.random.default_rng([seed, int(k) & 0x7FFFFFFF, int(c)])
            img = np.asarray(t, dtype=np.float32).reshape(size, size, 3)
            out.append(_augment(img, rng, rotation, shift, zoom, flip).reshape(-1))
        return pd.Series(out)
    return aug


def augment_images(tensors: DataFrame, id_col: str, copies: int, seed: int, size: int = 200, rotation: float = 50.0,
                   shift: float = 0.1, zoom: float = 0.1, flip: bool = True) -> DataFrame:
    """``copies`` seeded augmented copies of every image: the same seed, id and copy number
    always give the same image."""
    key = F.xxhash64(F.col(id_col).cast("string"))
    exploded = tensors.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    return exploded.withColumn("tensor", augment_udf(size, seed, rotation, shift, zoom, flip)(F.col("tensor"), key, F.col("copy")))


def augment_files(files: DataFrame, keep: Sequence[str], copies: int, seed: int, content_col: str = "content",
                  size: int = SIZE, rotation: float = 50.0, shift: float = 0.1, zoom: float = 0.1,
                  flip: bool = True) -> DataFrame:
    """``keep`` columns, ``copy`` and ``tensor``: seeded augmented copies of every readable PNG file.

    The first ``keep`` column is the file's id, a whole number. The same seed, id and copy number
    always give the same image.
    """
    def make(key, rgb):
        img = None if rgb is None else resize(rgb, size)
        for copy in range(copies if rgb is not None else 0):
            rng = np.random.default_rng([seed, key & 0xFFFFFFFFFFFFFFFF, copy])
            yield copy, _augment(img, rng, rotation, shift, zoom, flip).reshape(-1)
    return _from_files(files, keep, content_col, "copy int, tensor array<float>", make)


# --- texture ------------------------------------------------------------------------

def texture(img: np.ndarray) -> list[float]:
    """How edges of an image run: ten statistics of its gradients at two scales.

    Per scale: the mean and spread of edge strength, how far all edges share one direction, how
    far the edges of each 25 x 25 block do on average, and how far those blocks agree. Stripes
    have one direction everywhere; spots have edges in all of them.
    """
    grey = img.mean(axis=2, dtype=np.float64)
    out = []
    for width in (3, 9):
        sums = np.pad(grey, ((1, 0), (1, 0))).cumsum(0).cumsum(1)
        smooth = (sums[width:, width:] - sums[:-width, width:] - sums[width:, :-width] + sums[:-width, :-width]) / width ** 2
        dy, dx = np.gradient(smooth)
        strength = dx * dx + dy * dy
        double_angle = (dx + 1j * dy) ** 2
        total = strength.sum() + 1e-12
        n = len(smooth) // 25 * 25
        blocks = double_angle[:n, :n].reshape(n // 25, 25, n // 25, 25).sum(axis=(1, 3))
        local = np.abs(blocks)
        out += [np.sqrt(strength).mean(), np.sqrt(strength).std(), abs(double_angle.sum()) / total,
                local.sum() / total, abs(blocks.sum()) / (local.sum() + 1e-12)]
    return [float(v) for v in out]


def file_textures(files: DataFrame, keep: Sequence[str], content_col: str = "content", size: int = SIZE) -> DataFrame:
    """``keep`` columns and the ``texture`` of every PNG file, NULL for unreadable ones.

    Images are prepared as for tensors first.
    """
    return _from_files(files, keep, content_col, "texture array<double>",
                       lambda _, rgb: [(None if rgb is None else texture(resize(rgb, size)),)])
