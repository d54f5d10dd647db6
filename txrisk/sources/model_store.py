"""A versioned model store on any file system that Spark supports.

The store has two append-only Parquet tables: ``model_artifacts`` holds each version's kind, input
contract and deployment time, and ``model_nodes`` holds the trees. Each save or deployment appends a
row with a higher ``entry_no`` that references the ``revision`` of its trees. The latest row for a
version takes precedence.
"""

import logging
import re
import uuid
from dataclasses import astuple, dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.models.fraud_model import MAX_NODES, FraudModel
from txrisk.operators.contract import FeatureContract
from txrisk.schema import TABLE_SCHEMAS
from txrisk.sources import files
from txrisk.sources.tables import create_literal_df, table_path

log = logging.getLogger(__name__)

MAX_ENTRIES = 100_000
_ENTRIES_SCHEMA = f"{TABLE_SCHEMAS['model_artifacts']}, revision string, entry_no int"
_NODES_SCHEMA = f"{TABLE_SCHEMAS['model_nodes']}, revision string"
_NODES_PER_FILE = 100_000


class ModelNotFound(LookupError):
    """Raised when the requested model is not in any store."""


class ReadOnlyStore(PermissionError):
    """Raised on writes to a store whose tables are not partitioned by model version."""


@dataclass(frozen=True)
class Artifact:
    """Model metadata, excluding the trees. ``deployed_at`` is None if it was never deployed."""

    model_version: str
    model_kind: str
    deployed_at: datetime | None
    feature_names: list[str]
    type_categories: list[str] | None
    revision: str | None = None

    def contract(self) -> FeatureContract:
        """Return the model's input contract."""
        return FeatureContract(self.feature_names, self.type_categories)


@dataclass(frozen=True)
class ModelStore:
    """Saves, lists, loads and deploys the models in ``folder``."""

    spark: SparkSession
    folder: str

    def artifacts(self) -> list[Artifact]:
        """Return the latest metadata for each stored version."""
        if not files.exists(self.spark, table_path(self.folder, "model_artifacts")):
            return []
        entries = (
            self._read("model_artifacts", _ENTRIES_SCHEMA)
            .limit(MAX_ENTRIES + 1)
            .toArrow()
        )
        if len(entries) > MAX_ENTRIES:
            raise ValueError(
                f"{self.folder} records more than {MAX_ENTRIES} saves and deployments"
            )
        entries = entries.sort_by(
            [("model_version", "ascending"), ("entry_no", "ascending")]
        )
        rows = entries.drop_columns("entry_no").to_pylist()
        return list({row["model_version"]: Artifact(**row) for row in rows}.values())

    def deployments(self) -> list[Artifact]:
        """Return deployed artifacts in ascending order of deployment time, then version string."""
        deployed = [artifact for artifact in self.artifacts() if artifact.deployed_at]
        return sorted(
            deployed,
            key=lambda artifact: (artifact.deployed_at, artifact.model_version),
        )

    def artifact(self, version: str | None = None) -> Artifact:
        """Return the metadata for ``version``, defaulting to the latest deployment."""
        if version is None:
            matches = self.deployments()
        else:
            matches = [
                artifact
                for artifact in self.artifacts()
                if artifact.model_version == version
            ]
        if not matches:
            raise ModelNotFound(f"No model {version or 'in service'} in {self.folder}")
        return matches[-1]

    def load(self, version: str | Artifact | None = None) -> FraudModel:
        """Load the given model, defaulting to the latest deployment."""
        artifact = version if isinstance(version, Artifact) else self.artifact(version)
        nodes = (
            self._read("model_nodes", _NODES_SCHEMA)
            .filter(F.col("model_version") == artifact.model_version)
            .filter(F.col("revision").eqNullSafe(artifact.revision))
            .drop("model_version", "revision")
        )
        # Read one node past the limit so an oversized model is rejected rather than truncated.
        trees = nodes.limit(MAX_NODES + 1).toArrow()
        return FraudModel(
            artifact.model_version, artifact.model_kind, artifact.contract(), trees
        )

    def save(self, model: FraudModel, deployed_at: datetime | None = None) -> None:
        """Save a model, replacing any with the same version. Other versions are unaffected.

        The trees are written to a new directory, then committed with a single metadata file. Until
        that file exists, the previous revision stays intact and continues to be served.
        """
        self.check_writable(model.version)
        revision = uuid.uuid4().hex
        num_files = 1 + model.nodes.num_rows // _NODES_PER_FILE
        nodes = self.spark.createDataFrame(model.nodes).coalesce(num_files)
        nodes.write.parquet(
            f"{self._folder('model_nodes', model.version)}/revision={revision}"
        )
        features = model.contract.feature_names()
        categories = model.contract.vocabulary()
        self._list(
            Artifact(
                model.version, model.kind, deployed_at, features, categories, revision
            )
        )

    def deploy(self, version: str, deployed_at: datetime | None = None) -> None:
        """Deploy a stored version. The previous deployment stays active until this succeeds."""
        self.check_writable(version)
        self._list(
            replace(
                self.artifact(version), deployed_at=deployed_at or datetime.now(UTC)
            )
        )

    def check_writable(self, version: str) -> None:
        """Raise if ``version`` cannot be saved, so callers can fail fast before training."""
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", version):
            raise ValueError(f"'{version}' cannot be used as a model version")
        for table in ("model_artifacts", "model_nodes"):
            names = files.list_names(self.spark, table_path(self.folder, table))
            if not all(name.startswith("model_version=") for name in names):
                raise ReadOnlyStore(
                    f"{table} in {self.folder} is not divided by version and can only be read; "
                    "save to another folder, and give this one as the fallback"
                )
        files.touch(self.spark, f"{self.folder}/_WRITABLE")

    def _list(self, artifact: Artifact) -> None:
        version_dir = self._folder("model_artifacts", artifact.model_version)
        entry = (*astuple(artifact), len(files.list_names(self.spark, version_dir)))
        entry_df = create_literal_df(self.spark, [entry], _ENTRIES_SCHEMA).drop(
            "model_version"
        )
        entry_df.coalesce(1).write.mode("append").parquet(version_dir)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(table_path(self.folder, table))

    def _folder(self, table: str, version: str) -> str:
        return f"{table_path(self.folder, table)}/model_version={version}"


def load_model(
    spark: SparkSession,
    store_dir: str,
    version: str | None = None,
    fallback: str | None = None,
) -> FraudModel:
    """Load a model from the store at ``store_dir``.

    If the model is missing, fetch it from the store at ``fallback`` and cache a copy in
    ``store_dir`` for the next run.
    """
    local_store = ModelStore(spark, store_dir)
    try:
        return local_store.load(version)
    except ModelNotFound:
        if fallback is None:
            raise
    log.info("No model at %s; fetching it from %s", store_dir, fallback)
    fallback_store = ModelStore(spark, fallback)
    artifact = fallback_store.artifact(version)
    model = fallback_store.load(artifact)
    local_store.save(model, artifact.deployed_at)
    return model
