"""Butterworth low-pass design and zero-phase filtering of one block, in NumPy.

These are per-block helpers called inside Spark tasks (``applyInPandas``); the
distribution over recordings and over chunks of one recording is done by the
callers in :mod:`tessera.operators.signal`.

The filter is a sum of one-pole filters, so all that earlier samples do to later
ones is held by one number per pole: the sum of the earlier samples, each
weighted by the pole to the power of its distance.  Such a state lets a chunk of
a series be filtered exactly without the samples before it.
"""

from __future__ import annotations

import functools
import math

import numpy as np



def _poles(order: int, cutoff: float, fs: float) -> tuple[np.ndarray, np.ndarray]:
    """Analog poles, pre-warped for the bilinear transform, and logarithms of the digital ones.

    Logarithms stay exact where the poles themselves come close to 1, at very high rates.
    """
    wn = cutoff / (fs / 2.0)
    if not 0.0 < wn < 1.0:
        raise ValueError("cutoff must lie strictly between 0 and fs / 2")
    angles = np.pi * np.arange(-order + 1, order, 2) / (2 * order)
    analog = -np.exp(1j * angles) * math.tan(math.pi * wn / 2)
    return analog, np.log1p(2 * analog / (1 - analog))


def response_length(order: int, cutoff: float, fs: float, tol: float = 1e-13) -> int:
    """Samples after which the impulse response of the low-pass stays below ``tol``."""
    _, logs = _poles(order, cutoff, fs)
    return math.ceil(math.log(tol) / float(logs.real.max())) + 1


def lowpass_response(order: int, cutoff: float, fs: float, size: int | None = None) -> np.ndarray:
    """The first ``size`` values (default: all that matter) of the Butterworth impulse response.

    The filter is a sum of one-pole filters (partial fractions over the analog
    poles), so every value follows from its position and no error builds up.
    """
    analog, logs = _poles(order, cutoff, fs)
    n = np.arange(size or response_length(order, cutoff, fs))
    out = np.zeros(len(n))
    for pole, log in zip(analog, logs, strict=True):
        others = analog[analog != pole]
        weight = np.prod(-analog) / np.prod(pole - others) / (1 - pole)
        powers = weight * np.exp(n * log)
        out += powers.real
        out[1:] += powers.real[:-1]
    return out


class Lowpass:
    """A Butterworth low-pass for one sampling rate, run over pieces of a series.

    States are arrays with one complex number per pole.
    """

    def __init__(self, order: int, cutoff: float, fs: float):
        analog, self.logs = _poles(order, cutoff, fs)
        self._design = order, cutoff, fs
        self._length = response_length(order, cutoff, fs)
        #: Samples by which a series is extended at each end.
        self.pad = 3 * (order + 1)
        weights = [np.prod(-analog) / np.prod(p - analog[analog != p]) for p in analog]
        poles = np.exp(self.logs)
        # The response at n > 0 is the sum of factor * pole ** n.
        self._factors = np.array(weights) / (1 - analog) * (1 + 1 / poles)

    @functools.cached_property
    def _whole_response(self) -> np.ndarray:
        return lowpass_response(*self._design, min(self._length, 1 << 16))

    def _response(self, size: int) -> np.ndarray:
        if size <= len(self._whole_response) or self._length <= len(self._whole_response):
            return self._whole_response[:size]
        return lowpass_response(*self._design, min(self._length, size))

    def steady(self, value: float) -> np.ndarray:
        """The state after endlessly many samples of ``value``."""
        return -value / np.expm1(self.logs)

    def extended(self, x: np.ndarray, at_start: bool, at_end: bool) -> np.ndarray:
        """``x`` with an odd reflection at the ends of the series that it holds."""
        before = [2 * x[0] - x[self.pad : 0 : -1]] if at_start else []
        after = [2 * x[-1] - x[-2 : -self.pad - 2 : -1]] if at_end else []
        return np.concatenate([*before, x, *after])

    def run(self, x: np.ndarray, state: np.ndarray | None = None) -> np.ndarray:
        """One pass over ``x``, the samples before which left ``state`` (default: none)."""
        h = self._response(len(x))
        if len(h) <= 4096:
            out = np.convolve(h, x)[: len(x)]
        else:
            size = len(h) + len(x)
            out = np.fft.irfft(np.fft.rfft(h, size) * np.fft.rfft(x, size), size)[: len(x)]
        if state is not None:
            for log, weight in zip(self.logs, self._factors * state, strict=True):
                out += (weight * np.exp(log * np.arange(1, len(x) + 1))).real
        return out

    def state_after(self, x: np.ndarray) -> np.ndarray:
        """The state that ``x`` leaves if nothing came before it."""
        distance = np.arange(len(x) - 1, -1, -1)
        return np.array([np.exp(log * distance) @ x for log in self.logs])

    def carried(self, state: np.ndarray, size: int) -> np.ndarray:
        """What is left of ``state`` after ``size`` samples."""
        return np.exp(self.logs * size) * state

    def echo(self, state: np.ndarray, size: int) -> tuple[float, np.ndarray]:
        """What ``state`` adds to the last of ``size`` outputs, and to the state that these leave a pass backwards."""
        weights = self._factors * state
        both = self.logs[:, None] + self.logs[None, :]
        sums = np.expm1(both * size) / np.expm1(both)
        return float((weights * np.exp(self.logs * size)).sum().real), sums @ (weights * np.exp(self.logs))

    def zero_phase(
        self, x: np.ndarray, before: np.ndarray | None = None, after: np.ndarray | None = None
    ) -> np.ndarray:
        """Filter ``x`` forwards and then backwards.

        ``before`` and ``after`` are the states that the rest of the series leaves
        on either side.  Where one is missing, the series ends there: it is
        extended, and the pass starts from the steady state of its first input.
        """
        whole = self.extended(x, before is None, after is None)
        forward = self.run(whole, self.steady(whole[0]) if before is None else before)
        back = self.run(forward[::-1], self.steady(forward[-1]) if after is None else after)[::-1]
        start = self.pad if before is None else 0
        return back[start : start + len(x)]
