SELECT * FROM latest_names WHERE nametype = 'a'
