"""Test helpers for building small catalogs, manifests and file listings."""

from __future__ import annotations

import json

REPOSITORIES_SCHEMA = "repo_id bigint, latest_generation bigint"
CATALOG_FILES_SCHEMA = "repo_id bigint, generation bigint, body string"
MANIFESTS_SCHEMA = (
    "manifest_id bigint, repo_id bigint, folder string, body string, shard_count int"
)
FILES_SCHEMA = (
    "repo_id bigint, file_path string, size_bytes bigint, modified_at timestamp"
)


def body(*index_specs: str, listed: str | None = None) -> str:
    """Build catalog JSON from index specs of the form 'name id uuid uuid ...'.

    The top-level snapshot list contains the UUIDs in `listed`, defaulting to those of all indices.
    """

    def build_snapshots(uuids: list[str]) -> list[dict]:
        return [{"name": f"name of {uuid}", "uuid": uuid} for uuid in uuids]

    parsed_specs = [spec.split() for spec in index_specs]
    all_uuids = [uuid for _, _, *uuids in parsed_specs for uuid in uuids]
    return json.dumps(
        {
            "snapshots": build_snapshots(
                all_uuids if listed is None else listed.split()
            ),
            "indices": {
                name: {"id": index_id, "snapshots": build_snapshots(uuids)}
                for name, index_id, *uuids in parsed_specs
            },
        }
    )


# Deliberately truncated to produce invalid JSON.
MALFORMED_BODY = body("lost lost-id lost-uuid")[:-2]
