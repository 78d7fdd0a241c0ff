"""FFT-based histograms for all raw lag features of a series at once.

Each reading appears once at every lag, nearly always in the same bin, because bin edges differ little between lags. If
the bin were always the same, the histograms would be the cross-correlations of the sample weights with one indicator
per bin, which the FFT computes at a cost almost independent of the lookback. The few mismatches are moved to their
actual bins afterwards. The weights are integers, so rounding gives exactly the same result as direct summation.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from earlywarn.features import take_unchecked

# While sample count times the largest weight stays below this, FFT error is well within what rounding corrects.
MAX_EXACT_TOTAL = 2**44


class LaggedBins:
    """Binned lag features of consecutive samples. ``bins`` has one row per sample and one column per lag."""

    def __init__(self, bins: np.ndarray, width: int) -> None:
        (self.size, self.lookback), self.width = bins.shape, width
        middle = self.lookback // 2
        reference_bins = np.concatenate(
            [bins[0, :middle], bins[:, middle], bins[-1, middle + 1 :]]
        )

        # Split the samples into segments. Each FFT covers a segment plus its lookback to avoid circular wraparound.
        self._length = 1 << (2 * self.lookback).bit_length()
        self._step = self._length - self.lookback + 1
        padded = np.pad(reference_bins, (0, -self.size % self._step))
        segments = sliding_window_view(padded, self._length)[:: self._step]
        self._spectra = np.fft.rfft(
            (segments == np.arange(width)[:, None, None]).astype(float)
        ).T.copy()

        # Group the mismatches into runs with the same source and target histogram cell.
        expected_bins = sliding_window_view(reference_bins, self.lookback)
        rows, cols = np.nonzero(bins != expected_bins)
        correction_keys = (cols * width + expected_bins[rows, cols]) * width + bins[
            rows, cols
        ]
        order = np.argsort(correction_keys)
        correction_keys, self._runs = np.unique(
            correction_keys[order], return_index=True
        )
        self._exceptions = rows[order]
        self._sources = correction_keys // width
        self._targets = self._sources - self._sources % width + correction_keys % width

    def histograms(self, sample_indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum the given samples' ``weights`` by lag and bin. Their real and imaginary parts must be integers."""
        dense_weights = np.zeros(self.size + -self.size % self._step, complex)
        dense_weights[sample_indices] = weights
        weight_spectra = np.fft.rfft(
            np.stack([dense_weights.real, dense_weights.imag]).reshape(
                2, -1, self._step
            ),
            self._length,
        )
        cross_spectra = (
            np.conjugate(weight_spectra.transpose(2, 0, 1), order="C") @ self._spectra
        )
        real, imaginary = np.fft.irfft(cross_spectra, self._length, axis=0)[
            : self.lookback
        ].swapaxes(0, 1)
        sums = (np.rint(real) + 1j * np.rint(imaginary)).ravel()

        corrections = np.add.reduceat(
            take_unchecked(dense_weights, self._exceptions), self._runs
        )
        np.subtract.at(sums, self._sources, corrections)
        np.add.at(sums, self._targets, corrections)
        return sums.reshape(self.lookback, self.width)
