"""Decode raster and cube files on the executors using pluggable decoders.

A decoder takes a file's bytes and returns the granule's columns keyed by name. Arrays may have any
shape and are flattened in row-major order. If a decoder raises, the error message becomes the file's status.
"""

import io
import math
import struct
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, nullif
from pyspark.sql.types import StructType

from hazegrid.domain import FILL_VALUE, MET_VARIABLES
from hazegrid.sources.schemas import AXIS, TEXT, build_schema

Granule = Mapping[str, np.ndarray | str]
Decoder = Callable[[bytes], Granule]
_NullRule = Callable[[np.ndarray], np.ndarray] | None

GRID_EXTENSION = ".grd"
# .grd layout (little-endian): signature, two axis sizes, then both axes and the values as floats.
_GRID_SIGNATURE = b"AODG"
_GRID_HEADER = "<4sii"
_GRID_DTYPE = np.dtype("<f4")

RAW_CUBE_EXTENSION = ".cub"
# .cub layout: signature, three axis sizes, variable count, byte length of the time units, the time units string,
# and the axes as doubles. One block per variable follows: a padded name, then the fill value and values as floats.
_CUBE_SIGNATURE = b"METC"
_CUBE_HEADER = "<4s5i"
_CUBE_AXIS_DTYPE = np.dtype("<f8")
_CUBE_NAME_BYTES = 8


def decode_grid(content: bytes) -> Granule:
    """Decode a ``.grd`` raster."""
    header_size = struct.calcsize(_GRID_HEADER)
    if len(content) < header_size:
        raise ValueError("bad_header")
    signature, n_lat, n_lon = struct.unpack_from(_GRID_HEADER, content)
    if signature != _GRID_SIGNATURE or min(n_lat, n_lon) < 1:
        raise ValueError("bad_header")
    if len(content) != header_size + _GRID_DTYPE.itemsize * (
        n_lat + n_lon + n_lat * n_lon
    ):
        raise ValueError("bad_length")
    payload = np.frombuffer(content, _GRID_DTYPE, offset=header_size)
    return dict(
        zip(("latitude", "longitude", "aod"), np.split(payload, [n_lat, n_lat + n_lon]))
    )


def decode_cube(content: bytes) -> Granule:
    """Decode a ``.cub`` weather cube, keeping the first block for each variable and skipping unknown variables."""
    header_size = struct.calcsize(_CUBE_HEADER)
    if len(content) < header_size:
        raise ValueError("bad_header")
    signature, *shape, n_variables, time_units_size = struct.unpack_from(
        _CUBE_HEADER, content
    )
    if signature != _CUBE_SIGNATURE or min(*shape, n_variables, time_units_size) < 1:
        raise ValueError("bad_header")
    axes_start = header_size + time_units_size
    floats_per_block = 1 + math.prod(shape)
    blocks_start = axes_start + _CUBE_AXIS_DTYPE.itemsize * sum(shape)
    block_size = _CUBE_NAME_BYTES + _GRID_DTYPE.itemsize * floats_per_block
    if len(content) != blocks_start + n_variables * block_size:
        raise ValueError("bad_length")
    try:
        granule: dict = {"time_units": content[header_size:axes_start].decode()}
    except UnicodeDecodeError:
        raise ValueError("bad_text") from None

    axes = np.frombuffer(content, _CUBE_AXIS_DTYPE, sum(shape), axes_start)
    granule.update(
        zip(("time_offsets", "lat", "lon"), np.split(axes, np.cumsum(shape[:-1])))
    )
    pending_variables = {
        name.upper().ljust(_CUBE_NAME_BYTES).encode(): name for name in MET_VARIABLES
    }
    for start in range(blocks_start, len(content), block_size):
        if name := pending_variables.pop(
            content[start : start + _CUBE_NAME_BYTES], None
        ):
            payload = np.frombuffer(
                content, _GRID_DTYPE, floats_per_block, start + _CUBE_NAME_BYTES
            )
            granule[name] = np.where(payload[1:] == payload[0], np.nan, payload[1:])
    return granule


def _extract_first_band(arrays: Mapping) -> Granule:
    latitude, longitude, values = (
        np.asarray(arrays[name]) for name in ("latitude", "longitude", "AOD")
    )
    return {
        "latitude": latitude,
        "longitude": longitude,
        "aod": values[0] if values.ndim == 3 else values,
    }


def decode_npz(content: bytes) -> Granule:
    """Decode a NumPy archive with the arrays ``latitude``, ``longitude`` and ``AOD``."""
    with np.load(io.BytesIO(content)) as archive:
        return _extract_first_band(archive)


def decode_hdf5(content: bytes) -> Granule:
    """Decode the HDF5 datasets ``latitude``, ``longitude`` and ``AOD``. Executors need the optional ``h5py``."""
    import h5py

    with h5py.File(io.BytesIO(content), "r") as datasets:
        return _extract_first_band(datasets)


def decode_netcdf(content: bytes) -> Granule:
    """Decode a NetCDF weather cube with uppercase variable names. Executors need the optional ``netCDF4``."""
    import netCDF4

    with netCDF4.Dataset("granule", memory=content) as dataset:
        variables = dataset.variables
        axes = {
            "time_offsets": variables["time"][:],
            "lat": variables["lat"][:],
            "lon": variables["lon"][:],
        }
        values = {
            name: variables[name.upper()][:]
            for name in MET_VARIABLES
            if name.upper() in variables
        }
        return {"time_units": variables["time"].units, **axes, **values}


def _open(content: bytes | None, decoder: Decoder) -> Granule:
    """Decode a file into a ``status`` and flattened arrays, with masked values as NaN.

    Import and memory errors are re-raised because they do not indicate a corrupt file.
    """
    if not content:
        return {"status": "empty"}
    try:
        granule = {
            name: (
                value
                if isinstance(value, str)
                else np.ma.asarray(value, np.float64).filled(np.nan).ravel()
            )
            for name, value in decoder(content).items()
        }
        return granule | {"status": "ok"}
    except (ImportError, MemoryError):
        raise
    except Exception as error:
        return {"status": str(error) or type(error).__name__}


def _is_not_finite(values: np.ndarray) -> np.ndarray:
    return ~np.isfinite(values)


def _is_missing_retrieval(values: np.ndarray) -> np.ndarray:
    return ~np.isfinite(values) | (values == FILL_VALUE)


def _to_list_array(
    arrays: Sequence[np.ndarray | None], is_null: _NullRule
) -> pa.ListArray:
    """Build an Arrow list array with one entry per file."""
    offsets = np.cumsum(
        [0, *(0 if values is None else len(values) for values in arrays)]
    )
    flat = np.concatenate(
        [np.empty(0), *(values for values in arrays if values is not None)]
    )
    value_mask = is_null and is_null(flat)
    list_mask = pa.array([values is None for values in arrays], pa.bool_())
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(flat, mask=value_mask), mask=list_mask
    )


def _decode(
    raw_files: DataFrame,
    decoder: Decoder,
    string_columns: Sequence[str],
    array_columns: Mapping[str, _NullRule],
) -> DataFrame:
    passthrough_schema = raw_files.drop("content").schema

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            granules = [_open(content.as_py(), decoder) for content in batch["content"]]
            columns = {name: batch[name] for name in passthrough_schema.names}
            for name in string_columns:
                columns[name] = pa.array(
                    [granule.get(name) for granule in granules], batch["path"].type
                )
            for name, is_null in array_columns.items():
                columns[name] = _to_list_array(
                    [granule.get(name) for granule in granules], is_null
                )
            yield pa.record_batch(columns)

    decoded_schema = build_schema(
        **dict.fromkeys(string_columns, TEXT), **dict.fromkeys(array_columns, AXIS)
    )
    return raw_files.mapInArrow(
        decode_batches, StructType([*passthrough_schema, *decoded_schema])
    )


def decode_granules(raw_files: DataFrame, decoder: Decoder = decode_grid) -> DataFrame:
    """Replace each raster file's ``content`` with its axes, values and a ``status`` ('ok' or the error)."""
    return _decode(
        raw_files,
        decoder,
        ["status"],
        {"latitude": None, "longitude": None, "aod": _is_missing_retrieval},
    )


def decode_cubes(raw_files: DataFrame, decoder: Decoder = decode_netcdf) -> DataFrame:
    """Replace each weather cube's ``content`` with its decoded columns and a ``status``.

    Missing variables and non-finite values become null.
    """
    array_columns = dict.fromkeys(
        ("time_offsets", "lat", "lon", *MET_VARIABLES), _is_not_finite
    )
    return _decode(raw_files, decoder, ["status", "time_units"], array_columns)


def add_rejection_reason(decoded_df: DataFrame) -> DataFrame:
    """Replace ``status`` with a rejection ``reason``, which is null for successfully decoded files."""
    return decoded_df.withColumn("reason", nullif("status", lit("ok"))).drop("status")
