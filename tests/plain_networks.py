"""Reference implementations of the saved networks, run on one image (channel, y, x) at a time."""

import numpy as np

from tests.support import load


class ReferenceNetwork:
    def __init__(self, data_dir, model_name):
        rows = load(data_dir, "saved_tensors").query("model_name == @model_name")
        self.name = model_name
        self.tensors = {
            row.tensor_name.partition(".")[2]: row.vals.astype(float).reshape(row.shape)
            for row in rows.itertuples()
        }

    def run(self, layers: str, x):
        """Apply whitespace-separated layers, each a name with optional colon-separated arguments."""
        for layer in layers.split():
            name, *args = layer.split(":")
            layer_type = name.rpartition("_")[2].rstrip("0123456789")
            layer_type = {"mu": "fc", "var": "fc", "out": name[:2]}.get(
                layer_type, layer_type
            )
            x = getattr(self, layer_type)(name, x, *map(float, args))
        return x

    def encode(self, image):
        layers = "fc1 bn1 leak:.1 fc2 bn2 leak:.1 fc3 bn3 leak:.1 fc4"
        if self.name == "conv_vae":
            layers = """shape:1:28:28 conv1 bn1 leak conv2 bn2 leak max:2 conv3 bn3 leak max:2
                conv4 bn4 leak conv5 bn5 leak max:3 shape:-1 fc6 leak:.01 bn6 fc7 leak:.01"""
        hidden = self.run(layers, image)
        return self.run("mu", hidden), self.run("log_var", hidden)

    def decode(self, z):
        layers = "fc5 bn5 leak:.1 fc6 bn6 leak:.1 fc7 bn7 leak:.1 fc8"
        if self.name == "conv_vae":
            layers = """fc8 bn8 leak fc9 bn9 leak shape:128:3:3 up10:2:0 bn10 leak up11:1:1 bn11
                leak:.01 up12:2:0 bn12 leak:.01 up13:2:0 bn13 conv14 shape:-1"""
        return np.tanh(self.run(layers, z))

    def classify(self, image):
        x = self.run("shape:3:32:32 conv0 bn0", image)
        for block, stride in (("block1", 1), ("block2", 2), ("block3", 2)):
            layers = "@_bn1 @_conv1:{} @_bn2 leak @_conv2 @_bn3".replace(
                "@", block
            ).format(stride)
            y = self.run(layers, x)
            y[: len(x)] += x.reshape(
                len(x), y.shape[1], stride, y.shape[2], stride
            ).mean((2, 4))
            x = y
        return self.run("fc_out", self.run("bn_out leak", x).mean((1, 2)))

    def shape(self, _, x, *dims):
        return x.reshape(*map(int, dims))

    def leak(self, _, x, negative_slope=0):
        return np.where(x > 0, x, negative_slope * x)

    def fc(self, name, x):
        return self.tensors[f"{name}.weight"] @ x + self.tensors[f"{name}.bias"]

    def bn(self, name, x):
        param_names = ("gamma", "beta", "mean", "var")
        gamma, beta, mean, var = (
            self.tensors[f"{name}.{param}"] for param in param_names
        )
        return (gamma * (x.T - mean) / np.sqrt(var + 1e-5) + beta).T

    def max(self, _, x, kernel_size):
        return _reduce_windows(
            x, int(kernel_size), 2, lambda window: window.max(axis=(1, 2))
        )

    def conv(self, name, x, stride=1):
        weight = self.tensors[f"{name}.weight"]
        bias = self.tensors.get(f"{name}.bias", 0)
        padded = np.pad(x, ((0, 0), (1, 1), (1, 1)))
        return _reduce_windows(
            padded, 3, int(stride), lambda w: np.tensordot(weight, w, 3) + bias
        )

    def up(self, name, x, stride, padding):
        weight = self.tensors[f"{name}.weight"]
        s = int(stride)
        p = int(padding)
        k = weight.shape[-1]
        size = (x.shape[1] - 1) * s + k
        output = np.zeros((weight.shape[1], size, size))
        for i, j in np.ndindex(x.shape[1:]):
            output[:, s * i : s * i + k, s * j : s * j + k] += np.tensordot(
                x[:, i, j], weight, 1
            )
        return (
            output[:, p : size - p, p : size - p]
            + self.tensors[f"{name}.bias"][:, None, None]
        )


def _reduce_windows(x, size, stride, reduce_fn):
    starts = range(0, x.shape[1] - size + 1, stride)
    pixels = [
        [reduce_fn(x[:, i : i + size, j : j + size]) for j in starts] for i in starts
    ]
    return np.transpose(pixels, (2, 0, 1))
