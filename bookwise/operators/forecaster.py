"""Many-series demand forecaster, fitted per group with ``applyInPandas``.

The model follows the published decomposable form of Taylor and Letham,
"Forecasting at Scale" (2018):

    additive:        y = g(t) + s(t) + X b
    multiplicative:  y = g(t) * (1 + s(t) + X b)

* ``g`` is piecewise linear with ``n_changepoints`` potential slope changes
  spread over the first ``changepoint_range`` of the history, under a
  Laplace prior of scale ``changepoint_prior``;
* ``s`` is a Fourier series: weekly (order 3) and yearly (order 10, period
  365.25 days, on by default once two years of history exist), under a normal
  prior of scale ``seasonality_prior``;
* regressors are standardised (binary ones left as they are unless forced)
  under a normal prior of scale ``regressor_prior``.

``y`` is scaled by its largest absolute value and time to [0, 1].  The
posterior mode is found by iteratively reweighted ridge regression (the L1
changepoint prior as reweighted L2, the noise scale re-estimated each round);
multiplicative fits alternate between the trend and the seasonal/regressor
weights.  Intervals are deterministic: residual noise plus the variance of
future trend changes drawn at the historical changepoint rate and mean size.

Each group of the input frame is one fit: rows with ``_role = 'train'`` fit
the model and every row (train or predict) gets a prediction.  Grouping by
series key, cross-validation cutoff and parameter set turns backtests,
rolling-origin validation and grid search into one distributed job; a
single series is one task, which is tiny (a few thousand daily rows).
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwise.operators import ship_by_value

EPOCH = np.datetime64("1970-01-01")
OUTPUT_FIELDS = ("yhat", "yhat_lower", "yhat_upper", "trend", "weekly", "yearly", "regressors")


@dataclass(frozen=True)
class ForecastSettings:
    mode: str = "additive"
    changepoint_prior: float = 0.01
    seasonality_prior: float = 1.0
    yearly: object = "auto"
    weekly: object = "auto"
    interval: float = 0.80
    n_changepoints: int = 25
    changepoint_range: float = 0.8
    regressor_prior: float = 10.0
    standardize: object = "auto"


# The settings of the three forecasts: the tuned daily model, the notebook's
# per-category model and the basic dashboard model.
TUNED = ForecastSettings()
NOTEBOOK = ForecastSettings(mode="multiplicative", changepoint_prior=0.05, seasonality_prior=10.0,
                            yearly=True, weekly=True, interval=0.95, standardize=True)
BASIC = ForecastSettings(mode="multiplicative", changepoint_prior=0.05, seasonality_prior=10.0)

_Z = {0.80: 1.2815515655446004, 0.95: 1.959963984540054}


def _z(interval: float) -> float:
    if interval in _Z:
        return _Z[interval]
    # Acklam-free fallback: invert the normal CDF by bisection.
    from math import erf, sqrt
    target, lo, hi = 0.5 + interval / 2, 0.0, 10.0
    for _ in range(80):
        mid = (lo + hi) / 2
        if 0.5 * (1 + erf(mid / sqrt(2))) < target:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    x = 2 * np.pi * np.outer(days, np.arange(1, order + 1)) / period
    return np.column_stack([np.sin(x), np.cos(x)])


def _ridge(A: np.ndarray, y: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    lhs = A.T @ A + np.diag(penalty)
    return np.linalg.lstsq(lhs, A.T @ y, rcond=None)[0]


class _Model:
    def __init__(self, train: pd.DataFrame, regressors: list[str], s: ForecastSettings):
        self.s = s
        ds = train["ds"].to_numpy(dtype="datetime64[D]")
        self.t0 = ds.min()
        span = (ds.max() - self.t0).astype(int)
        self.T = float(max(span, 1))
        y = train["y"].to_numpy(dtype=float)
        self.y_scale = float(np.max(np.abs(y))) or 1.0
        t = (ds - self.t0).astype(int) / self.T
        n_cp = min(s.n_changepoints, max(0, int(np.floor(len(ds) * s.changepoint_range)) - 1))
        if n_cp > 0:
            hist = np.sort(t)[: int(np.ceil(len(t) * s.changepoint_range))]
            idx = np.linspace(0, len(hist) - 1, n_cp + 1).round().astype(int)[1:]
            self.cps = np.unique(hist[idx])
        else:
            self.cps = np.array([])
        self.weekly = (span >= 14) if s.weekly == "auto" else bool(s.weekly)
        self.yearly = (span >= 730) if s.yearly == "auto" else bool(s.yearly)
        self.regressors = regressors
        self.reg_stats = {}
        for r in regressors:
            x = train[r].to_numpy(dtype=float)
            binary = set(np.unique(x[~np.isnan(x)])) <= {0.0, 1.0}
            if (s.standardize == "auto" and binary) or s.standardize is False:
                self.reg_stats[r] = (0.0, 1.0)
            else:
                sd = float(np.nanstd(x, ddof=1)) if len(x) > 1 else 0.0
                self.reg_stats[r] = (float(np.nanmean(x)), sd if sd > 0 else 1.0)
        self._fit(train, y / self.y_scale)

    def _trend_basis(self, ds: np.ndarray) -> np.ndarray:
        t = (ds - self.t0).astype(int) / self.T
        cols = [np.ones_like(t), t] + [np.maximum(t - c, 0.0) for c in self.cps]
        return np.column_stack(cols)

    def _season_basis(self, ds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        days = (ds - EPOCH).astype(int).astype(float)
        w = _fourier(days, 7.0, 3) if self.weekly else np.zeros((len(days), 0))
        yr = _fourier(days, 365.25, 10) if self.yearly else np.zeros((len(days), 0))
        return w, yr

    def _reg_basis(self, frame: pd.DataFrame) -> np.ndarray:
        if not self.regressors:
            return np.zeros((len(frame), 0))
        cols = []
        for r in self.regressors:
            mu, sd = self.reg_stats[r]
            cols.append((np.nan_to_num(frame[r].to_numpy(dtype=float)) - mu) / sd)
        return np.column_stack(cols)

    def _fit(self, train: pd.DataFrame, y: np.ndarray) -> None:
        s = self.s
        ds = train["ds"].to_numpy(dtype="datetime64[D]")
        G = self._trend_basis(ds)
        W, Y = self._season_basis(ds)
        R = self._reg_basis(train)
        S = np.column_stack([W, Y, R])
        prior_s = np.concatenate([np.full(W.shape[1] + Y.shape[1], s.seasonality_prior),
                                  np.full(R.shape[1], s.regressor_prior)])
        n_cp = len(self.cps)
        sigma2 = max(float(np.var(y)) * 0.1, 1e-6)
        delta_abs = np.full(n_cp, s.changepoint_prior)
        wg = np.zeros(G.shape[1])
        b = np.zeros(S.shape[1])
        mult = s.mode == "multiplicative"
        for _ in range(12):
            pen_g = np.concatenate([[sigma2 / 25.0, sigma2 / 25.0],
                                    sigma2 / (s.changepoint_prior * np.maximum(delta_abs, 1e-6))])
            pen_b = sigma2 / prior_s ** 2
            if not mult:
                A = np.column_stack([G, S])
                w = _ridge(A, y, np.concatenate([pen_g, pen_b]))
                wg, b = w[: G.shape[1]], w[G.shape[1]:]
                fitted = A @ w
            else:
                factor = 1.0 + S @ b
                wg = _ridge(G * factor[:, None], y, pen_g)
                g = G @ wg
                if S.shape[1]:
                    b = _ridge(S * g[:, None], y - g, pen_b)
                fitted = g * (1.0 + S @ b)
            delta_abs = np.abs(wg[2:])
            sigma2 = max(float(np.mean((y - fitted) ** 2)), 1e-9)
        self.wg, self.b, self.sigma2 = wg, b, sigma2
        self.n_w, self.n_y = W.shape[1], Y.shape[1]
        self.cp_rate = n_cp / 1.0 if n_cp else 0.0
        self.cp_scale = float(np.mean(np.abs(wg[2:]))) if n_cp else 0.0

    def predict(self, frame: pd.DataFrame) -> pd.DataFrame:
        ds = frame["ds"].to_numpy(dtype="datetime64[D]")
        g = self._trend_basis(ds) @ self.wg
        W, Y = self._season_basis(ds)
        R = self._reg_basis(frame)
        bw, by, br = self.b[: self.n_w], self.b[self.n_w: self.n_w + self.n_y], self.b[self.n_w + self.n_y:]
        weekly, yearly, reg = W @ bw, Y @ by, R @ br
        if self.s.mode == "multiplicative":
            weekly, yearly, reg = g * weekly, g * yearly, g * reg
            scale_unc = 1.0 + (W @ bw + Y @ by + R @ br)
        else:
            scale_unc = np.ones_like(g)
        yhat = g + weekly + yearly + reg
        t = (ds - self.t0).astype(int) / self.T
        ahead = np.maximum(t - 1.0, 0.0)
        trend_var = self.cp_rate * 2 * self.cp_scale ** 2 * ahead ** 3 / 3.0
        sd = np.sqrt(self.sigma2 + trend_var * scale_unc ** 2)
        z = _z(self.s.interval)
        ys = self.y_scale
        return pd.DataFrame({"yhat": yhat * ys, "yhat_lower": (yhat - z * sd) * ys,
                             "yhat_upper": (yhat + z * sd) * ys, "trend": g * ys, "weekly": weekly * ys,
                             "yearly": yearly * ys, "regressors": reg * ys})


def fit_predict(pdf: pd.DataFrame, regressors: list[str], settings: ForecastSettings) -> pd.DataFrame:
    """Fit one group on its ``train`` rows and predict all its rows.

    A group that cannot be fitted (fewer than two training rows, or a
    numerical failure) gets NaN predictions, which callers score as failed.
    """
    pdf = pdf.sort_values("ds").reset_index(drop=True)
    out = pdf.copy()
    train = pdf[(pdf["_role"] == "train") & pdf["y"].notna()]
    try:
        if len(train) < 2:
            raise ValueError("not enough history")
        preds = _Model(train, regressors, settings).predict(pdf)
        if not np.all(np.isfinite(preds.to_numpy())):
            raise FloatingPointError("non-finite prediction")
    except (ValueError, FloatingPointError, np.linalg.LinAlgError):
        preds = pd.DataFrame({c: np.full(len(pdf), np.nan) for c in OUTPUT_FIELDS})
    for c in OUTPUT_FIELDS:
        out[c] = preds[c].to_numpy()
    return out


def forecast_groups(df: DataFrame, keys: list[str], regressors: list[str],
                    settings: ForecastSettings | None = None, setting_cols: bool = False) -> DataFrame:
    """Fit and predict every group of ``df``.

    ``df`` holds ``keys``, ``ds`` (DATE), ``y`` (DOUBLE, NULL on rows to
    predict), ``_role`` ('train' or 'predict') and the regressors.  With
    ``setting_cols=True`` each group reads ``mode``, ``changepoint_prior``
    and ``seasonality_prior`` from its own rows (they must be among the
    keys), which is how a parameter grid runs as one job.  Output: the input
    columns plus the forecast fields.
    """
    base = asdict(settings or TUNED)
    fields = [f for f in df.schema.fields]
    out_schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields] +
                           [f"{c} double" for c in OUTPUT_FIELDS])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        conf = dict(base)
        if setting_cols and len(pdf):
            conf["mode"] = str(pdf["mode"].iloc[0])
            conf["changepoint_prior"] = float(pdf["changepoint_prior"].iloc[0])
            conf["seasonality_prior"] = float(pdf["seasonality_prior"].iloc[0])
        res = fit_predict(pdf, regressors, ForecastSettings(**conf))
        return res[[f.name for f in fields] + list(OUTPUT_FIELDS)]

    ship_by_value(__name__)
    cols = [F.col(f.name) for f in fields]
    # A stated number of partitions is kept, so that small series are still fitted side by side.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.select(*cols).repartition(tasks, *keys).groupBy(*keys).applyInPandas(run, out_schema)
