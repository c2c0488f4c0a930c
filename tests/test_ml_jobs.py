"""Which churn jobs train anew."""

from unittest.mock import MagicMock

import pytest

from cartwheel.ml import jobs


def test_training_and_cross_validation_fit_anew_on_equal_features(monkeypatch):
    for name in ("train", "prep", "TableStore"):
        monkeypatch.setattr(jobs, name, MagicMock())
    monkeypatch.setattr(jobs, "_contents", lambda features: (1, 1))
    monkeypatch.setattr(jobs, "_latest", ((1, 1), "an earlier run"))
    jobs.churn_gbt_training_job(MagicMock(), "folder")
    jobs.churn_cross_validation_job(MagicMock(), "folder")
    assert jobs.train.train_run.call_count == 2


@pytest.mark.parametrize("job, step", [
    ("churn_feature_importance_job", "train_run"),
    ("churn_model_training_job", "training_job"),
    ("training_run_log_job", "train_run"),
    ("churn_cross_validation_job", "train_run"),
    ("model_version_register_job", "train_run"),
])
def test_training_reads_the_feature_table_from_one_written_copy(monkeypatch, job, step):
    for name in ("train", "prep", "TableStore"):
        monkeypatch.setattr(jobs, name, MagicMock())
    monkeypatch.setattr(jobs, "written", lambda features, name: "a written copy")
    monkeypatch.setattr(jobs, "_contents", lambda features: features)
    monkeypatch.setattr(jobs, "_latest", None)
    getattr(jobs, job)(MagicMock(), "folder")
    assert getattr(jobs.train, step).call_args.args[1] == "a written copy"
    assert jobs.prep.features_frame.call_count == 1
