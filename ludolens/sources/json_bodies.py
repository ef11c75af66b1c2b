"""Strict, single-pass parsing of the raw JSON in a ``body`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from ludolens.functions.logic import ColumnOrName, is_true, bind_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_troubled",
}


def parse_json(
    df: DataFrame, schema_ddl: str, json_text: ColumnOrName = "body"
) -> DataFrame:
    """Add a ``valid_json`` flag and a ``document`` column parsed with ``schema_ddl``, null for invalid JSON.

    ``json_text`` may be an expression that wraps ``body``. A field or array element with a mismatched type becomes
    null without affecting the rest of the document.

    ``from_json`` ignores anything after the first value and cannot distinguish a type mismatch from a syntax error.
    The body must therefore parse inside both an object and an array, since trailing text could close only one of them.
    """
    schema = DataType.fromDDL(schema_ddl)
    envelope_json = F.concat(
        F.lit('{"document":'), json_text, F.lit(',"_closed":true}')
    )

    def parse_envelope(data_type: DataType) -> Column:
        envelope_schema = (
            StructType()
            .add("document", data_type)
            .add("_closed", "boolean")
            .add("_troubled", "string")
        )
        return F.from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS)

    is_single_value = F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1
    # Use a generator so the document is parsed once; a plain column would be re-parsed by each filter.
    parsed = df.select("*", F.inline(F.array(parse_envelope(schema))))
    is_valid, document = is_true(F.col("_closed") & is_single_value), F.col("document")
    if (variant_schema := _with_variant_elements(schema)) != schema:
        # One non-object element makes the parser discard the whole array, so re-parse the rare corrupt record.
        reparsed = bind_once(
            parse_envelope(variant_schema)["document"],
            lambda doc: _parse_variant_elements(doc, schema),
        )
        document = F.when(F.col("_troubled").isNull(), document).otherwise(reparsed)
    result = bind_once(
        is_valid,
        lambda valid: F.struct(
            valid.alias("valid_json"), F.when(valid, document).alias("document")
        ),
    )
    return parsed.select(*df.columns, F.inline(F.array(result)))


def parse_error_reason(content: Column) -> Column:
    """Return the error reason for invalid JSON or missing ``content``, otherwise null. An empty array is valid."""
    return F.when(~F.col("valid_json"), "invalid_json").when(
        content.isNull(), "unknown_shape"
    )


def _with_variant_elements(data_type: DataType) -> DataType:
    """Return ``data_type`` with arrays of structs replaced by arrays of variants."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_variant_elements(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, MapType):
        return MapType(data_type.keyType, _with_variant_elements(data_type.valueType))
    is_struct_array = isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    )
    return ArrayType(VariantType()) if is_struct_array else data_type


def _parse_variant_elements(value: Column, data_type: DataType) -> Column:
    """Convert a ``_with_variant_elements(data_type)`` value to ``data_type``, parsing each array element separately."""
    if _with_variant_elements(data_type) == data_type:
        return value
    if isinstance(data_type, MapType):
        return F.transform_values(
            value, lambda _, entry: _parse_variant_elements(entry, data_type.valueType)
        )
    if isinstance(data_type, ArrayType):
        json_strings = F.transform(value, lambda element: F.to_json(element))
        return F.transform(
            json_strings,
            lambda text: F.when(
                text.startswith("{"), F.from_json(text, data_type.elementType)
            ),
        )
    typed_struct = value
    for field in data_type:
        if _with_variant_elements(field.dataType) != field.dataType:
            typed_struct = typed_struct.withField(
                field.name, _parse_variant_elements(value[field.name], field.dataType)
            )
    return typed_struct
