"""Storage for fitted models and their results."""

from keelsync.models.classifier import Classifier
from keelsync.session import create_local_dataframe
from keelsync.sources.folders import Folder
from keelsync.sources.tables import SnapshotTable


class ModelStore:
    """Snapshot tables for one model's parameters, predictions and held-out evaluation metrics."""

    def __init__(self, folder: Folder):
        self.model = SnapshotTable(folder / "model")
        self.predictions = SnapshotTable(folder / "predictions")
        self.quality = SnapshotTable(folder / "quality")

    def save_classifiers(self, **classifiers: Classifier) -> None:
        rows = [
            (name, model.intercept, dict(model.weights))
            for name, model in classifiers.items()
        ]
        schema = "name string, intercept double, weights map<string, double>"
        self.model.replace(
            create_local_dataframe(self.model.folder.spark, rows, schema)
        )

    def load_classifiers(self) -> dict[str, Classifier]:
        return {
            name: Classifier(*parameters)
            for name, *parameters in self.model.read().collect()
        }
