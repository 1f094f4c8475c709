"""Starcast: rating prediction and recommendation jobs for Apache Spark."""

from starcast.models.effect_fitting import fit_effects
from starcast.models.effects import EffectModel
from starcast.models.factors import FactorModel, FactorSettings, train_factors
from starcast.session import build_session
from starcast.sources.outputs import read_output

__all__ = [
    "EffectModel",
    "FactorModel",
    "FactorSettings",
    "build_session",
    "fit_effects",
    "read_output",
    "train_factors",
]
