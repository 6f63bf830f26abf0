"""Image preparation on tiny PNG files the test writes itself."""

import struct
import zlib

import numpy as np

from sparkyard.operators import images as IM
from sparkyard.plans import images as jobs
from sparkyard.sources.tables import read_table


def _png(path, rgb):
    """Write an RGB uint8 array as a PNG file (made-up test image)."""
    h, w, _ = rgb.shape
    raw = b"".join(b"\x00" + rgb[y].tobytes() for y in range(h))

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)
    data = b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0))
    data += chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")
    with open(path, "wb") as f:
        f.write(data)


def test_prepare_and_augment(spark, workdir):
    import os
    rng = np.random.default_rng(0)
    arrays = {}
    for label in ("cat", "dog"):
        os.makedirs(f"{workdir}/img/{label}")
        for i in range(2):
            a = rng.integers(0, 256, size=(7, 5, 3), dtype=np.uint8)
            _png(f"{workdir}/img/{label}/{i}.png", a)
            arrays[f"{label}/{i}.png"] = a
    imgs = IM.read_images(spark, f"{workdir}/img")
    tensors = IM.image_tensors(imgs, size=10).collect()
    assert sorted(r["label"] for r in tensors) == ["cat", "cat", "dog", "dog"]
    for r in tensors:
        key = "/".join(r["path"].split("/")[-2:])
        src = arrays[key]
        expected = src[IM._nearest_index(7, 10)][:, IM._nearest_index(5, 10)].astype(np.float32) / 255.0
        np.testing.assert_allclose(np.array(r["tensor"]), expected.reshape(-1), atol=1e-6)
    df = IM.image_tensors(imgs, size=10)
    a1 = IM.augment_images(df, "path", copies=3, seed=5, size=10).orderBy("path", "copy").collect()
    a2 = IM.augment_images(df, "path", copies=3, seed=5, size=10).orderBy("path", "copy").collect()
    assert len(a1) == 12 and [r["tensor"] for r in a1] == [r["tensor"] for r in a2]
    values = np.concatenate([np.array(r["tensor"]) for r in a1])
    assert values.min() >= 0 and values.max() <= 1


def _file(width, height, depth, colour, rows, extra=b""):
    """A PNG file from rows that already hold their filter type (made-up test image)."""
    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))
    header = struct.pack(">IIBBBBB", width, height, depth, colour, 0, 0, 0)
    return IM.PNG_SIGNATURE + chunk(b"IHDR", header) + extra + chunk(b"IDAT", zlib.compress(rows)) + chunk(b"IEND", b"")


def test_png_kinds_and_row_filters():
    # The same 3 x 3 grey picture, each row stored by another filter.
    rows = [[1, 10, 10, 10], [2, 5, 5, 5], [3, 8, 0, 255]]
    assert IM.decode_png(_file(3, 3, 8, 0, bytes(sum(rows, []))))[:, :, 1].tolist() == [[10, 20, 30], [15, 25, 35], [15, 20, 26]]
    assert IM.decode_png(_file(2, 2, 8, 0, bytes([0, 10, 20, 4, 1, 1])))[:, :, 0].tolist() == [[10, 20], [11, 21]]
    assert IM.decode_png(_file(5, 1, 1, 0, bytes([0, 0b10110000])))[0, :, 2].tolist() == [255, 0, 255, 255, 0]
    assert IM.decode_png(_file(1, 1, 16, 2, bytes([0, 1, 99, 2, 99, 3, 99]))).tolist() == [[[1, 2, 3]]]
    assert IM.decode_png(_file(2, 1, 8, 4, bytes([0, 7, 0, 9, 255]))).tolist() == [[[7, 7, 7], [9, 9, 9]]]
    palette = struct.pack(">I", 6) + b"PLTE" + bytes([1, 2, 3, 4, 5, 6]) + b"\x00" * 4
    assert IM.decode_png(_file(2, 1, 4, 3, bytes([0, 0x10]), palette)).tolist() == [[[4, 5, 6], [1, 2, 3]]]


def test_unreadable_files_have_no_pixels():
    whole = _file(2, 2, 8, 0, bytes([0, 10, 20, 4, 1, 1]))
    for data in (None, b"", b"not an image", whole[:20], whole[:45], _file(2, 2, 8, 3, bytes(6)), _file(2, 2, 8, 0, bytes(2)),
                 _file(2, 1, 8, 0, bytes([9, 0, 0])), _file(0, 0, 8, 0, b"")):
        assert IM.decode_png(data) is None


def test_decoded_tables_match_the_image_source(spark, sf001, workdir):
    """Landed files look the same to Spark's own image source, whatever their colour type."""
    rows = read_table(spark, sf001, "images").collect()
    for row in rows:
        with open(f"{workdir}/{row['image_id']}.png", "wb") as f:
            f.write(row["content"])
    want = {int(r["path"].split("/")[-1][:-4]): r["tensor"]
            for r in IM.image_tensors(IM.read_images(spark, workdir), size=20).collect()}
    got = {r["image_id"]: r["tensor"] for r in IM.file_tensors(read_table(spark, sf001, "images"), ["image_id"], size=20).collect()}
    assert got.keys() == want.keys() and len(got) == sum(bool(r["content"]) for r in rows)
    for key, tensor in got.items():
        np.testing.assert_allclose(tensor, want[key], atol=1e-6)


def _pattern(rng, striped):
    """A made-up picture: stripes in one direction, or round spots."""
    y, x = np.mgrid[0:90, 0:70]
    angle, step = rng.uniform(0, np.pi), rng.uniform(6, 12)
    wave = np.sin((x * np.cos(angle) + y * np.sin(angle)) * 2 * np.pi / step)
    if not striped:
        wave = np.minimum(wave, np.sin((y * np.cos(angle) - x * np.sin(angle)) * 2 * np.pi / step))
    grey = np.clip(128 + 90 * np.sign(wave) + rng.normal(0, 10, wave.shape), 0, 255).astype(np.uint8)
    return _file(70, 90, 8, 0, b"".join(b"\x00" + row.tobytes() for row in grey))


def test_classes_are_learnt_from_training_images(spark, workdir):
    rng = np.random.default_rng(3)
    rows = [(i, f"{'test' if i % 3 == 0 else 'train'}/{('dots', 'lines')[i % 2]}/{i}.PNG", _pattern(rng, i % 2)) for i in range(60)]
    rows += [(60, "test/dots/60.png", b""), (61, "train/lines/61.png", b"damaged")]
    spark.createDataFrame(rows, "image_id long, path string, content binary").write.parquet(f"{workdir}/images.parquet")
    got = {r["image_id"]: r for r in jobs.image_class_scoring(spark, workdir).collect()}
    assert len(got) == 62 and all(got[i]["probability"] is got[i]["predicted"] is None for i in (60, 61))
    assert sum(got[i]["predicted"] == got[i]["label"] for i in range(0, 60, 3)) >= 19
    copies = jobs.image_augment(spark, workdir)
    assert copies.count() == 40 * jobs.COPIES and copies.columns == ["image_id", "label", "copy", "tensor"]
    some = copies.filter("image_id = 1").orderBy("copy").collect()
    assert some == copies.filter("image_id = 1").orderBy("copy").collect()
    assert some[0]["tensor"] != some[1]["tensor"]
    assert jobs.image_tensor_prepare(spark, workdir).filter("size(tensor) = 120000").count() == 60
