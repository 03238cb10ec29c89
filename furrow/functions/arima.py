"""Small seasonal ARIMA helper used inside Spark tasks, for many monthly series at a time.

Estimation is conditional sum of squares (CSS) minimised with Levenberg-Marquardt; order selection
is the stepwise search of Hyndman and Khandakar (2008) by BIC; forecast intervals come from
the psi weights of the integrated model (Box and Jenkins). Series are short (one value per
month), so NumPy works on a whole batch of them: each series has the steps and the result it
would have alone, at a small part of the cost.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

Z95 = 1.959964
#: So many series take less time one by one in plain floats than together, month by month, in NumPy. Most
#: steps of a fit concern the few series that converge late.
FEW = 32
#: So many series at a time keep the arrays of a step within the processor's cache.
AT_ONCE = 1_000


@dataclass
class Model:
    kind: str  # "sarima", "arima", "constant"
    p: int
    d: int
    q: int
    P: int = 0
    D: int = 0
    Q: int = 0
    s: int = 12
    ar: list[float] = field(default_factory=list)
    ma: list[float] = field(default_factory=list)
    sar: list[float] = field(default_factory=list)
    sma: list[float] = field(default_factory=list)
    intercept: float = 0.0
    sigma2: float = 0.0
    bic: float = float("nan")
    n_obs: int = 0


def _poly_mul(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.convolve(a, b)


def ar_poly(m: Model) -> np.ndarray:
    """Coefficients of phi(B) * Phi(B^s) as [1, -a1, -a2, ...]."""
    reg = np.r_[1.0, -np.asarray(m.ar, float)]
    seas = np.zeros(m.s * m.P + 1)
    seas[0] = 1.0
    for i, c in enumerate(m.sar, 1):
        seas[i * m.s] = -c
    return _poly_mul(reg, seas)


def ma_poly(m: Model) -> np.ndarray:
    """Coefficients of theta(B) * Theta(B^s) as [1, b1, b2, ...]."""
    reg = np.r_[1.0, np.asarray(m.ma, float)]
    seas = np.zeros(m.s * m.Q + 1)
    seas[0] = 1.0
    for i, c in enumerate(m.sma, 1):
        seas[i * m.s] = c
    return _poly_mul(reg, seas)


def diff_poly(d: int, D: int, s: int) -> np.ndarray:
    poly = np.array([1.0])
    for _ in range(d):
        poly = _poly_mul(poly, np.array([1.0, -1.0]))
    for _ in range(D):
        seas = np.zeros(s + 1)
        seas[0], seas[s] = 1.0, -1.0
        poly = _poly_mul(poly, seas)
    return poly


def difference(x: np.ndarray, d: int, D: int, s: int) -> np.ndarray:
    for _ in range(d):
        x = x[1:] - x[:-1]
    for _ in range(D):
        x = x[s:] - x[:-s]
    return x


def residuals(w: np.ndarray, m: Model) -> np.ndarray:
    """CSS residuals of the ARMA part on the differenced series."""
    theta = np.array([*m.ar, *m.ma, *m.sar, *m.sma], float)[:, None]
    return _residuals((w - m.intercept)[:, None], theta, (m.p, m.q, m.P, m.Q), m.s)[:, 0]


def _split(theta: np.ndarray, orders: tuple[int, int, int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The rows of theta that hold the ar, ma, sar and sma coefficients."""
    p, q, P, Q = orders
    return theta[:p], theta[p:p + q], theta[p + q:p + q + P], theta[p + q + P:p + q + P + Q]


def _residuals(z: np.ndarray, theta: np.ndarray, orders: tuple[int, int, int, int], s: int) -> np.ndarray:
    """CSS residuals e = (AR(B) / MA(B)) z of many series; z has a row per month and a column per
    series, theta a row per coefficient.

    Deviations from the mean and residuals count as zero before the start, so every order has
    a residual for each observation and sums of squares of different orders compare. For the
    same reason a shorter series may have zeros in front.
    """
    ar, ma, sar, sma = _split(theta, orders)
    e = z.copy()
    for step, coefs in ((1, ar), (s, sar)):
        z = e.copy() if len(coefs) else e
        for lag, c in enumerate(coefs, 1):
            e[lag * step:] -= c * z[:max(len(z) - lag * step, 0)]
    for step, coefs in ((s, sma), (1, ma)):
        if step == 1 and 1 <= len(coefs) <= 2 and e.shape[1] <= FEW:
            for i, series in enumerate(zip(e.T.tolist(), *coefs.tolist())):
                e[:, i] = _without_ma(*series)
            continue
        # residuals one step apart depend on each other, those within a step do not
        for start in range(step, len(e), step) if len(coefs) else ():
            now = e[start:start + step]
            for lag, c in enumerate(coefs[:start // step], 1):
                now -= c * e[start - lag * step:start - lag * step + len(now)]
    return e


def _without_ma(z: list[float], c1: float, c2: float = 0.0) -> list[float]:
    """z / (1 + c1 B + c2 B^2) for one series, rounded as `_residuals` rounds it by rows."""
    e, last, before = [], 0.0, 0.0
    for now in z:
        last, before = now - c1 * last - c2 * before, last
        e.append(last)
    return e


def _roots_ok(c: np.ndarray) -> np.ndarray:
    """For each column c, whether all roots of 1 - c1 B - c2 B^2 - ... lie outside the unit
    circle; closed form for orders 1 and 2."""
    if len(c) == 0:
        return np.ones(c.shape[1], bool)
    if len(c) == 1:
        return np.abs(c[0]) < 0.9999
    if len(c) == 2:
        return (np.abs(c[1]) < 0.9999) & (c[0] + c[1] < 0.9999) & (c[1] - c[0] < 0.9999)
    return np.array([bool(np.isfinite(x).all() and np.all(np.abs(np.roots(np.r_[1.0, -x][::-1])) > 1.0001)) for x in c.T], bool)


def _solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The solution of each linear system, NaN for singular ones."""
    try:
        return np.linalg.solve(a, b[..., None])[..., 0]
    except np.linalg.LinAlgError:
        if len(a) == 1:
            return np.full_like(b, np.nan)
        half = len(a) // 2
        return np.concatenate([_solve(a[:half], b[:half]), _solve(a[half:], b[half:])])


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ts,ts->s", a, b)


def _levenberg_marquardt(w: np.ndarray, residual, x0: np.ndarray, admissible, iters: int = 60, tol: float = 1e-10):
    """Minimise the sum of squares of each column of residual(values, columns, x) by Levenberg-Marquardt
    with a forward-difference Jacobian; steps that leave the admissible region or do not lower
    the sum are rejected by raising the damping. Every column has its own damping and end.
    Returns the points and their sums of squares."""
    k, count = x0.shape
    x = x0.copy()
    f = np.empty(count)
    lam = np.full(count, 1e-3)
    accepted = np.zeros(count, int)
    grad, hess = np.empty((count, k)), np.empty((count, k, k))

    def derive(columns, z, base):
        """Gradient and Hessian of the columns, with values z and residuals base, at their points."""
        h = 1e-6 * np.maximum(1.0, np.abs(x[:, columns]))
        near = np.repeat(x[:, None, columns], k, axis=1)
        near[np.arange(k), np.arange(k)] += h
        jac = residual(np.tile(z, k), np.tile(columns, k), near.reshape(k, -1)).reshape(len(z), k, -1)
        jac -= base[:, None]
        jac /= h
        for i in range(k):
            grad[columns, i] = _squares(jac[:, i], base)
            for j in range(i + 1):
                hess[columns, i, j] = hess[columns, j, i] = _squares(jac[:, i], jac[:, j])

    def advance(columns):
        """Try a step for the columns; whether each of them goes on."""
        damped = hess[columns]
        diagonal = np.einsum("sii->si", damped)
        diagonal += lam[columns, None] * (diagonal + 1e-12)
        xn = x[:, columns] + _solve(damped, -grad[columns]).T
        inside = np.flatnonzero(admissible(xn))
        tried, xn = columns[inside], xn[:, inside]
        z = w[:, tried]
        r = residual(z, tried, xn)
        fn = _squares(r, r)
        lower = np.isfinite(fn) & (fn < f[tried])
        moved = tried[lower]
        gain = (f[moved] - fn[lower]) / np.maximum(f[moved], 1e-300)
        x[:, moved], f[moved] = xn[:, lower], fn[lower]
        accepted[moved] += 1
        raised = lam[columns] * 10
        goes_on = raised < 1e12
        raised[inside[lower]] = np.maximum(lam[moved] / 10, 1e-12)
        lam[columns] = raised
        further = (gain >= tol) & (accepted[moved] < iters)
        goes_on[inside[lower]] = further
        if further.any():
            lower[lower] = further
            derive(tried[lower], *((z, r) if lower.all() else (z[:, lower], r[:, lower])))
        return goes_on

    open_ = np.arange(count)
    for part in _parts(open_):
        z = w[:, part]
        r = residual(z, part, x[:, part])
        f[part] = _squares(r, r)
        derive(part, z, r)
    while len(open_):
        open_ = open_[np.concatenate([advance(part) for part in _parts(open_)])]
    return x, f


def _parts(columns: np.ndarray) -> list[np.ndarray]:
    return [columns[start:start + AT_ONCE] for start in range(0, len(columns), AT_ONCE)]


@dataclass
class _Fits:
    """One order fitted to many series: a column of coefficients, the residual variance and the
    BIC of each; the BIC is infinite where the series is too short or the fit is not usable."""

    theta: np.ndarray
    sigma2: np.ndarray
    bic: np.ndarray


def _stack(xs: list[np.ndarray], d: int, D: int, s: int) -> tuple[np.ndarray, np.ndarray]:
    """The differenced series as columns, zeros in front of the shorter ones, and their lengths."""
    ws = [difference(np.asarray(x, float), d, D, s) for x in xs]
    n = np.array([len(w) for w in ws])
    stacked = np.zeros((n.max(), len(ws)))
    for i, w in enumerate(ws):
        stacked[len(stacked) - len(w):, i] = w
    return stacked, n


def _fit_order(w: np.ndarray, n: np.ndarray, orders: tuple[int, int, int, int], s: int, with_intercept: bool = False) -> _Fits:
    """Fit one order by CSS to every column of w, whose last n rows are the series."""
    p, q, P, Q = orders
    arma = p + q + P + Q
    k = arma + (1 if with_intercept else 0)
    fits = _Fits(np.zeros((k, len(n))), np.full(len(n), np.nan), np.full(len(n), np.inf))
    long = np.flatnonzero(n - (p + s * P) >= max(k + 2, 3))
    if len(long) == 0:
        return fits
    w, n = w[:, long], n[long]
    present = np.arange(len(w))[:, None] >= len(w) - n

    def admissible(theta):
        ar, ma, sar, sma = _split(theta, orders)
        return _roots_ok(ar) & _roots_ok(sar) & _roots_ok(-ma) & _roots_ok(-sma)

    def resid(z, columns, theta):
        return _residuals(z - theta[arma] * present[:, columns] if with_intercept else z, theta[:arma], orders, s)

    theta = np.zeros((k, len(long)))
    if with_intercept:
        theta[-1] = w.sum(axis=0) / n
    with np.errstate(all="ignore"):
        if k > 0:
            theta, best = _levenberg_marquardt(w, resid, theta, admissible)
        else:
            best = _squares(w, w)
        sigma2 = best / n
        bic = np.where(sigma2 <= 0, -1e300, n * np.log(sigma2) + (k + 1) * np.log(n))
    fits.theta[:, long], fits.sigma2[long] = theta, sigma2
    fits.bic[long] = np.where(np.isfinite(best), bic, np.inf)
    return fits


def _model(fits: _Fits, i: int, kind: str, orders: tuple[int, int, int, int], d: int, D: int, s: int, n_obs: int) -> Model | None:
    if fits.bic[i] == np.inf:
        return None
    p, q, P, Q = orders
    ar, ma, sar, sma, mean = (part.tolist() for part in np.split(fits.theta[:, i], np.cumsum(orders)))
    return Model(kind, p, d, q, P, D, Q, s, ar, ma, sar, sma, mean[0] if mean else 0.0, float(fits.sigma2[i]), float(fits.bic[i]), n_obs)


def fit_each(xs: list[np.ndarray], p: int, d: int, q: int, P: int = 0, D: int = 0, Q: int = 0, s: int = 12,
             with_intercept: bool = False, kind: str = "arima") -> list[Model | None]:
    """Fit one order by CSS to every series; None when it is too short or the fit is not usable."""
    if not xs:
        return []
    fits = _fit_order(*_stack(xs, d, D, s), (p, q, P, Q), s, with_intercept)
    return [_model(fits, i, kind, (p, q, P, Q), d, D, s, len(x)) for i, x in enumerate(xs)]


def fit(x: np.ndarray, p: int, d: int, q: int, P: int = 0, D: int = 0, Q: int = 0, s: int = 12,
        with_intercept: bool = False, kind: str = "arima") -> Model | None:
    """`fit_each` for one series."""
    return fit_each([x], p, d, q, P, D, Q, s, with_intercept, kind)[0]


def stepwise_each(xs: list[np.ndarray], seasonal: bool, d: int = 1, D: int = 1, s: int = 12, max_p: int = 2, max_q: int = 2,
                  max_P: int = 2, max_Q: int = 2, max_order: int = 5) -> list[Model | None]:
    """Stepwise order search by BIC starting from small models, for every series.

    Each series takes its own way through the orders; those that need the same order at the
    same time are fitted together.
    """
    if not xs:
        return []
    kind = "sarima" if seasonal else "arima"
    if not seasonal:
        max_P = max_Q = 0
        D = 0
    w, n = _stack(xs, d, D, s)
    fitted: dict[tuple, _Fits] = {}
    known: dict[tuple, np.ndarray] = {}

    def allowed(o):
        return all(0 <= a <= most for a, most in zip(o, (max_p, max_q, max_P, max_Q))) and sum(o) <= max_order

    def require(o, series):
        if o not in fitted:
            fitted[o] = _Fits(np.zeros((sum(o), len(xs))), np.full(len(xs), np.nan), np.full(len(xs), np.inf))
            known[o] = np.zeros(len(xs), bool)
        new = series[~known[o][series]]
        if len(new):
            found = _fit_order(w[:, new], n[new], o, s)
            fitted[o].theta[:, new], fitted[o].sigma2[new], fitted[o].bic[new] = found.theta, found.sigma2, found.bic
            known[o][new] = True

    starts = [(0, 0, 0, 1), (0, 0, 0, 0), (1, 0, 1, 0), (0, 1, 0, 1)] if seasonal else [(0, 0, 0, 0), (1, 0, 0, 0), (0, 1, 0, 0), (2, 2, 0, 0)]
    steps = [(1, 0, 0, 0), (-1, 0, 0, 0), (0, 1, 0, 0), (0, -1, 0, 0), (1, 1, 0, 0), (-1, -1, 0, 0)]
    if seasonal:
        steps += [(0, 0, 1, 0), (0, 0, -1, 0), (0, 0, 0, 1), (0, 0, 0, -1), (0, 0, 1, 1), (0, 0, -1, -1)]

    best_o: list[tuple | None] = [None] * len(xs)
    best = np.full(len(xs), np.inf)

    def improve(o, series, margin):
        better = series[fitted[o].bic[series] < best[series] - margin]
        best[better] = fitted[o].bic[better]
        for i in better:
            best_o[i] = o
        return better

    everyone = np.arange(len(xs))
    for o in filter(allowed, starts):
        require(o, everyone)
        improve(o, everyone, 0.0)
    improved = {i for i in range(len(xs)) if best_o[i] is not None}
    while improved:
        at: dict[tuple, list[int]] = {}
        for i in sorted(improved):
            at.setdefault(best_o[i], []).append(i)
        moves = [(tuple(a + b for a, b in zip(o, step)), np.array(series)) for o, series in at.items() for step in steps]
        moves = [(o, series) for o, series in moves if allowed(o)]
        for o in dict.fromkeys(o for o, _ in moves):
            require(o, np.concatenate([series for other, series in moves if other == o]))
        improved = {int(i) for o, series in moves for i in improve(o, series, 1e-9)}
    return [None if o is None else _model(fitted[o], i, kind, o, d, D, s, len(xs[i])) for i, o in enumerate(best_o)]


def stepwise(x: np.ndarray, seasonal: bool, **limits: int) -> Model | None:
    """`stepwise_each` for one series."""
    return stepwise_each([x], seasonal, **limits)[0]


def fit_each_with_fallbacks(xs: list[np.ndarray]) -> list[tuple[str, Model | None]]:
    """A constant series gets the mean model; otherwise the first that succeeds of the
    seasonal search, the non-seasonal search, ARIMA(1,1,1), and ARIMA(0,1,0) with drift."""
    xs = [np.asarray(x, float) for x in xs]
    found: list[tuple[str, Model | None]] = [("failed", None)] * len(xs)
    left = []
    for i, x in enumerate(xs):
        if len(x) == 0:
            found[i] = "empty", None
        elif np.all(x == x[0]):
            found[i] = "ok", Model("constant", 0, 0, 0, intercept=float(x[0]), sigma2=0.0, n_obs=len(x))
        else:
            left.append(i)
    for label, attempt in (
        ("seasonal", lambda some: stepwise_each(some, True)),
        ("nonseasonal", lambda some: stepwise_each(some, False)),
        ("fixed_111", lambda some: fit_each(some, 1, 1, 1)),
        ("drift_010", lambda some: fit_each(some, 0, 1, 0, with_intercept=True)),
    ):
        for i, m in zip(left, attempt([xs[i] for i in left])):
            if m is not None:
                found[i] = label, m
        left = [i for i in left if found[i][1] is None]
    return found


def by_length(attempt, xs: list[np.ndarray], most: int = 1_000_000) -> list:
    """attempt(xs), called with series of similar length at a time: none is padded to more than
    twice its own length, and no call has many more than `most` values."""
    found: list = [None] * len(xs)
    order = sorted(range(len(xs)), key=lambda i: len(xs[i]))
    start = 0
    for end in range(1, len(order) + 1):
        longest = len(xs[order[end]]) if end < len(order) else math.inf
        if longest > 2 * len(xs[order[start]]) or (end - start) * longest > most:
            group = order[start:end]
            for i, result in zip(group, attempt([xs[i] for i in group])):
                found[i] = result
            start = end
    return found


def fit_with_fallbacks(x: np.ndarray) -> tuple[str, Model | None]:
    """`fit_each_with_fallbacks` for one series."""
    return fit_each_with_fallbacks([x])[0]


def forecast(x: np.ndarray, m: Model, h: int) -> tuple[np.ndarray, np.ndarray]:
    """Point forecasts and their standard errors for h steps after the end of x."""
    x = np.asarray(x, float)
    if m.kind == "constant":
        return np.full(h, m.intercept), np.zeros(h)
    w = difference(x, m.d, m.D, m.s)
    e = residuals(w, m)
    a = -ar_poly(m)[1:]
    b = ma_poly(m)[1:]
    z = list(w - m.intercept)
    ee = list(e)
    for _ in range(h):
        t = len(z)
        v = sum(a[i] * z[t - 1 - i] for i in range(len(a)) if t - 1 - i >= 0)
        v += sum(b[j] * ee[t - 1 - j] for j in range(len(b)) if t - 1 - j >= 0)
        z.append(v)
        ee.append(0.0)
    wf = np.asarray(z[len(w):]) + m.intercept
    # undo the differencing: x_t = w_t + sum_i c_i x_{t-i}
    dp = diff_poly(m.d, m.D, m.s)
    c = -dp[1:]
    hist = list(x)
    out = []
    for k in range(h):
        t = len(hist)
        v = wf[k] + sum(c[i] * hist[t - 1 - i] for i in range(len(c)))
        hist.append(v)
        out.append(v)
    # psi weights of the integrated model
    full_ar = _poly_mul(ar_poly(m), dp)
    fa = -full_ar[1:]
    psi = np.zeros(h)
    psi[0] = 1.0
    for j in range(1, h):
        val = b[j - 1] if j - 1 < len(b) else 0.0
        for i in range(min(j, len(fa))):
            val += fa[i] * psi[j - 1 - i]
        psi[j] = val
    se = np.sqrt(m.sigma2 * np.cumsum(psi ** 2))
    return np.asarray(out), se
