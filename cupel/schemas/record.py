"""Avro record schemas, loaded from a file or from a registry entry."""

import json
from dataclasses import dataclass, field
from importlib import resources
from pathlib import Path

# Avro primitive types mapped to their Spark SQL types.
SPARK_TYPES = {
    "boolean": "boolean",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "bytes": "binary",
    "string": "string",
}


class InvalidSchemaError(ValueError):
    """Raised when a schema is not a valid or supported Avro record schema."""


@dataclass(eq=False)
class AvroType:
    """A node in a parsed Avro schema.

    ``members`` holds a record's field types, a union's branches, or the types in one array or map entry.
    ``names`` holds a record's field names. ``size`` is a fixed type's byte length or an enum's symbol count.
    """

    kind: str
    members: list["AvroType"] = field(default_factory=list)
    names: list[str] = field(default_factory=list)
    size: int = 0


@dataclass(frozen=True)
class FlatField:
    """A field that maps to a single table column: a primitive, or a union of a primitive and null."""

    name: str
    kind: str
    null_branch: int | None = None

    @property
    def required(self) -> bool:
        return self.null_branch is None


@dataclass(frozen=True)
class RecordSchema:
    """A parsed record schema, shared by validation, encoding and decoding to keep them consistent."""

    root: AvroType

    @classmethod
    def load(cls, path: str | None = None) -> "RecordSchema":
        """Load an ``.avsc`` file, by default the packaged transaction schema. Raises if the file is missing."""
        file = Path(path) if path else resources.files(__package__) / "transaction.avsc"
        return cls.parse(file.read_text(encoding="utf-8"))

    @classmethod
    def parse(cls, text: str) -> "RecordSchema":
        """Parse a schema's JSON text, or raise ``InvalidSchemaError``."""
        try:
            root = _resolve_type(json.loads(text), {}, "")
        except (ValueError, LookupError, TypeError, RecursionError) as error:
            raise InvalidSchemaError(f"not an Avro schema: {error!r}") from error
        if root.kind != "record":
            raise InvalidSchemaError(f"expected a record schema, found {root.kind}")
        return cls(root)

    @property
    def fields(self) -> list[FlatField]:
        """The fields as table columns. Raises if any field is nested."""
        return [
            _flatten(name, member)
            for name, member in zip(self.root.names, self.root.members)
        ]

    @property
    def kinds(self) -> dict[str, str]:
        """Field names mapped to their primitive Avro types, in wire order."""
        return {column.name: column.kind for column in self.fields}


def _flatten(name: str, node: AvroType) -> FlatField:
    if node.kind in SPARK_TYPES:
        return FlatField(name, node.kind)
    match node.kind, [member.kind for member in node.members]:
        case "union", ["null", kind] if kind in SPARK_TYPES:
            return FlatField(name, kind, null_branch=0)
        case "union", [kind, "null"] if kind in SPARK_TYPES:
            return FlatField(name, kind, null_branch=1)
    raise InvalidSchemaError(
        f"field {name!r} is neither a primitive nor a nullable primitive"
    )


def _resolve_type(
    node: object, named_types: dict[str, AvroType], namespace: str
) -> AvroType:
    """Convert schema JSON to ``AvroType`` nodes, resolving references to named types."""
    match node:
        case str(name) if name == "null" or name in SPARK_TYPES:
            return AvroType(name)
        case str(name):
            return named_types.get(f"{namespace}.{name}") or named_types[name]
        case list(branches) if not any(isinstance(branch, list) for branch in branches):
            return _union(
                [_resolve_type(branch, named_types, namespace) for branch in branches]
            )
        case {"type": "array", "items": items}:
            return AvroType("blocks", [_resolve_type(items, named_types, namespace)])
        case {"type": "map", "values": values}:
            return AvroType(
                "blocks",
                [AvroType("string"), _resolve_type(values, named_types, namespace)],
            )
        case {"type": "enum", "name": str(), "symbols": list(symbols)}:
            return named_types.setdefault(
                _full_name(node, namespace), AvroType("enum", size=len(symbols))
            )
        case {"type": "fixed", "name": str(), "size": int(size)} if 0 <= size < 2**31:
            return named_types.setdefault(
                _full_name(node, namespace), AvroType("fixed", size=size)
            )
        case {"type": "record", "name": str(), "fields": list(fields)}:
            full_name = _full_name(node, namespace)
            record = named_types[full_name] = AvroType(
                "record", names=[f["name"] for f in fields]
            )
            if len(set(record.names)) < len(record.names):
                raise ValueError(f"record {full_name} repeats a field name")
            record.members = [
                _resolve_type(f["type"], named_types, full_name.rpartition(".")[0])
                for f in fields
            ]
            return record
        case {"type": str(name)}:
            return _resolve_type(name, named_types, namespace)
    raise ValueError(f"unknown type {node!r}")


def _union(branches: list[AvroType]) -> AvroType:
    primitives = [
        branch.kind
        for branch in branches
        if branch.kind == "null" or branch.kind in SPARK_TYPES
    ]
    if len(set(primitives)) < len(primitives):
        raise ValueError("a union repeats a type")
    return AvroType("union", branches)


def _full_name(node: dict, enclosing_namespace: str) -> str:
    namespace = node.get("namespace", enclosing_namespace)
    return (
        f"{namespace}.{node['name']}"
        if namespace and "." not in node["name"]
        else node["name"]
    )
