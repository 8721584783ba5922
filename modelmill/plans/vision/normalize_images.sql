SELECT image_id,
    [
        [
            [
                (pixels[(c * 32 + y) * 32 + x + 1] / 255 - [0.4914, 0.4822, 0.4465][c + 1])
                / [0.2023, 0.1994, 0.2010][c + 1]
                FOR x IN range(32)
            ]
            FOR y IN range(32)
        ]
        FOR c IN range(3)
    ] AS tensor
FROM color_images
WHERE len(pixels) = 3072
