"""Versioned JSON manifests that list the committed Parquet directories."""

import json
import uuid

from stockroom.sources.storage import Storage

_MANIFEST_FILE = "manifest.json"


class ManifestStore:
    """Stores manifests in ``folder`` under sequential versions, starting at 1.

    Concurrent writers are safe where directory renames are atomic (HDFS, ADLS, POSIX). On plain
    object stores, run one writer at a time.
    """

    def __init__(self, storage: Storage, folder: str):
        self._storage = storage
        self._folder = folder
        self._latest: tuple[int, dict] = (0, {})

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and its content, or ``(0, {})`` before the first commit."""
        cached_version, content = self._latest
        version, step = cached_version, 1
        while step:
            if self._storage.exists(
                f"{self._folder_of(version + step)}/{_MANIFEST_FILE}"
            ):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > cached_version:
            content = self._read(version)["content"]
            self._latest = (version, content)
        return version, content

    def publish(self, version: int, content: dict) -> bool:
        """Commit ``content`` as manifest ``version``. Return False if another writer committed that version first."""
        token = uuid.uuid4().hex
        tmp_dir = f"{self._folder}/draft-{token}"
        self._storage.write_new(
            f"{tmp_dir}/{_MANIFEST_FILE}",
            json.dumps({"token": token, "content": content}).encode(),
        )
        # Renaming onto an existing directory never overwrites its manifest, so the stored token shows who committed.
        self._storage.rename(tmp_dir, self._folder_of(version))
        return self._read(version)["token"] == token

    def _folder_of(self, version: int) -> str:
        return f"{self._folder}/{version:010d}"

    def _read(self, version: int) -> dict:
        return json.loads(
            self._storage.read(f"{self._folder_of(version)}/{_MANIFEST_FILE}")
        )
